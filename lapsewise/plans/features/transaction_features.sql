WITH per_payment AS (
    SELECT *, (actual_amount_paid = 0)::INTEGER AS is_free, expires - made AS length,
           CASE WHEN payment_plan_days != 0 THEN actual_amount_paid / payment_plan_days
                WHEN actual_amount_paid != 0 THEN 0 END AS per_day,
           nullif(greatest(made - lag(made) OVER history, 0), 0) AS d_transaction,
           nullif(greatest(expires - lag(expires) OVER history, 0), 0) AS d_expire_date,
           is_auto_renew = 0 AND expires BETWEEN DATE '2017-02-01' AND DATE '2017-02-28' AS at_risk,
           count(*) OVER (PARTITION BY msno, payment_method_id) AS same_method,
           count(*) OVER (PARTITION BY msno, payment_plan_days) AS same_days,
           count(*) OVER (PARTITION BY msno, plan_list_price) AS same_price,
           count(*) OVER (PARTITION BY msno, actual_amount_paid) AS same_paid,
           count(*) OVER (PARTITION BY msno, is_auto_renew) AS same_renewal
    FROM {dated_payments}
    WHERE release_no = 1 AND is_complete AND made IS NOT NULL AND expires IS NOT NULL
    WINDOW history AS (PARTITION BY msno ORDER BY made, expires))
SELECT msno,
       count(DISTINCT payment_method_id)::INTEGER AS payment_method_id_nunique,
       first(payment_method_id ORDER BY same_method DESC, payment_method_id)
           AS payment_method_id_most_common,
       count(DISTINCT payment_plan_days)::INTEGER AS payment_plan_days_nunique,
       first(payment_plan_days ORDER BY same_days DESC, payment_plan_days)
           AS payment_plan_days_most_common,
       count(DISTINCT plan_list_price)::INTEGER AS plan_list_price_nunique,
       first(plan_list_price ORDER BY same_price DESC, plan_list_price)
           AS plan_list_price_most_common,
       avg(plan_list_price) AS plan_list_price_mean,
       stddev_samp(plan_list_price) AS plan_list_price_std,
       count(DISTINCT actual_amount_paid)::INTEGER AS actual_amount_paid_nunique,
       first(actual_amount_paid ORDER BY same_paid DESC, actual_amount_paid)
           AS actual_amount_paid_most_common,
       avg(actual_amount_paid) AS actual_amount_paid_mean,
       stddev_samp(actual_amount_paid) AS actual_amount_paid_std,
       1 - avg(is_auto_renew) AS is_auto_renew_pcet_of_zero,
       count(DISTINCT is_auto_renew)::INTEGER - 1 AS is_auto_renew_change_or_not,
       first(is_auto_renew ORDER BY same_renewal DESC, is_auto_renew) AS is_auto_renew_most_common,
       avg(is_cancel) AS is_cancel_mean,
       count(DISTINCT is_cancel)::INTEGER - 1 AS is_cancel_change_or_not,
       avg((discount > 0)::INTEGER) AS discount_amount_find_positive_pct,
       avg(discount) AS discount_amount_mean,
       sum(discount)::BIGINT AS discount_amount_sum,
       (count(DISTINCT greatest(discount, 0)) > 1)::INTEGER AS discount_positive_binary_has,
       avg(is_free) AS free_mean,
       (count(DISTINCT is_free) > 1)::INTEGER AS free_binary_has,
       avg(length) AS length_mean,
       sum(length)::BIGINT AS length_sum,
       coalesce(stddev_samp(length), 0) AS length_std,
       coalesce(avg(per_day), 0) AS amtperday_mean,
       coalesce(stddev_samp(per_day), 0) AS amtperday_std,
       min(made) AS transaction_date_first,
       coalesce(avg(d_transaction), 0) AS d_transaction_mean,
       coalesce(stddev_samp(d_transaction), 0) AS d_transaction_std,
       coalesce(avg(d_expire_date), 0) AS d_expire_date_mean,
       coalesce(stddev_samp(d_expire_date), 0) AS d_expire_date_std,
       (count(DISTINCT at_risk) > 1)::INTEGER AS potential_churn_binary_has,
       (first(length ORDER BY made, expires) + coalesce(sum(d_expire_date), 0))::BIGINT
           AS membership_days
FROM per_payment
GROUP BY msno
