WITH observed AS (
    SELECT msno, date_diff('month', DATE '2016-01-01', month_start) AS step,
           [is_auto_renew, is_cancel, payment_plan_days_norm, actual_amount_paid_norm] AS channels
    FROM {monthly_payments})
SELECT msno, list(coalesce(channels, [0, 0, 0, 0]) ORDER BY step) AS steps
FROM (SELECT msno, unnest(range(13)) AS step FROM (SELECT DISTINCT msno FROM observed))
LEFT JOIN observed USING (msno, step)
GROUP BY msno
