SELECT feature, category, count(*) FILTER (is_churn = 0) AS retained,
       count(*) FILTER (is_churn = 1) AS churned
FROM (SELECT is_churn, COLUMNS([
                 'city', 'gender', 'registered_via', 'payment_method_id_most_common',
                 'payment_plan_days_most_common', 'is_auto_renew_change_or_not',
                 'is_auto_renew_most_common', 'is_cancel_change_or_not',
                 'discount_positive_binary_has', 'free_binary_has', 'potential_churn_binary_has'
             ])::VARCHAR
      FROM {full_feature_table})
UNPIVOT INCLUDE NULLS (category FOR feature IN (COLUMNS(* EXCLUDE (is_churn))))
GROUP BY feature, category
