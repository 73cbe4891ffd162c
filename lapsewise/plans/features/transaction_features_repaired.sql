-- A repair changes only plan days, list price and discount; the other features carry over.
WITH per_payment AS (
    SELECT *,
           count(*) OVER (PARTITION BY msno, repaired_days) AS same_days,
           count(*) OVER (PARTITION BY msno, repaired_price) AS same_price
    FROM {repaired_payments}
    WHERE is_complete AND made IS NOT NULL AND expires IS NOT NULL),
repaired AS (
    SELECT msno,
           count(DISTINCT repaired_days)::INTEGER AS payment_plan_days_nunique,
           first(repaired_days ORDER BY same_days DESC, repaired_days)
               AS payment_plan_days_most_common,
           count(DISTINCT repaired_price)::INTEGER AS plan_list_price_nunique,
           first(repaired_price ORDER BY same_price DESC, repaired_price)
               AS plan_list_price_most_common,
           avg(repaired_price) AS plan_list_price_mean,
           max(repaired_price)::BIGINT - min(repaired_price) AS plan_list_price_max_min_diff,
           max(actual_amount_paid)::BIGINT - min(actual_amount_paid)
               AS actual_amount_paid_max_min_diff,
           avg(repaired_discount) AS discount_amount_mean,
           sum(repaired_discount)::BIGINT AS discount_amount_sum,
           (count(DISTINCT repaired_discount) > 1)::INTEGER AS discount_amount_has_discount,
           coalesce(avg(CASE WHEN repaired_days != 0 THEN actual_amount_paid / repaired_days
                             WHEN actual_amount_paid != 0 THEN 0 END), 0) AS amtperday_mean
    FROM per_payment
    GROUP BY msno)
SELECT msno, payment_method_id_nunique, payment_method_id_most_common,
       r.payment_plan_days_nunique, r.payment_plan_days_most_common, r.plan_list_price_nunique,
       r.plan_list_price_most_common, r.plan_list_price_mean, r.plan_list_price_max_min_diff,
       actual_amount_paid_nunique, actual_amount_paid_most_common, actual_amount_paid_mean,
       r.actual_amount_paid_max_min_diff, is_auto_renew_pcet_of_zero, is_auto_renew_change_or_not,
       is_auto_renew_most_common, is_cancel_mean, is_cancel_change_or_not,
       discount_amount_find_positive_pct, r.discount_amount_mean, r.discount_amount_sum,
       r.discount_amount_has_discount, free_mean, free_binary_has AS free_has_discount,
       length_mean, length_sum, length_std, r.amtperday_mean, transaction_date_first,
       d_transaction_mean, d_transaction_std, d_expire_date_mean, d_expire_date_std,
       potential_churn_binary_has AS potential_churn_has_discount, membership_days
FROM {transaction_features}
JOIN repaired r USING (msno)
