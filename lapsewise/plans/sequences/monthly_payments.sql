WITH logged AS (
    SELECT msno, date_trunc('month', made)::DATE AS month_start, is_auto_renew, is_cancel,
           ln(payment_plan_days::DOUBLE + 0.001) AS term,
           ln(actual_amount_paid::DOUBLE + 0.001) AS paid
    FROM {dated_payments}
    WHERE release_no = 1 AND made IS NOT NULL AND payment_plan_days >= 0
      AND actual_amount_paid >= 0 AND msno IN (SELECT msno FROM members)),
capped AS (
    SELECT *, least((term - avg(term) OVER ()) / nullif(stddev_pop(term) OVER (), 0), 2) AS t,
           least((paid - avg(paid) OVER ()) / nullif(stddev_pop(paid) OVER (), 0), 2) AS p
    FROM logged),
scaled AS (
    SELECT *, (t - min(t) OVER ()) / nullif(max(t) OVER () - min(t) OVER (), 0) AS term_share,
           (p - min(p) OVER ()) / nullif(max(p) OVER () - min(p) OVER (), 0) AS paid_share
    FROM capped)
SELECT msno, month_start,
       least(count(*) FILTER (is_auto_renew = 1), 1)::INTEGER AS is_auto_renew,
       least(count(*) FILTER (is_cancel = 1), 1)::INTEGER AS is_cancel,
       coalesce(avg(term_share), 0) AS payment_plan_days_norm,
       coalesce(avg(paid_share), 0) AS actual_amount_paid_norm
FROM scaled
GROUP BY msno, month_start
