-- The full feature table's 53 numeric features, one row per user and feature.
SELECT *
FROM (SELECT msno, is_churn, COLUMNS(* EXCLUDE (
                 msno, is_churn, city, gender, registered_via, payment_method_id_most_common,
                 payment_plan_days_most_common, is_auto_renew_change_or_not,
                 is_auto_renew_most_common, is_cancel_change_or_not,
                 discount_positive_binary_has, free_binary_has, potential_churn_binary_has
             ))::DOUBLE
      FROM {full_feature_table})
UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE (msno, is_churn))))
