-- The churn rates by payment habit but for their intervals.
WITH cells AS (
    SELECT *, count(*) OVER (PARTITION BY msno, attribute, x) AS occurrences
    FROM payments
    UNPIVOT (x FOR attribute IN (is_auto_renew, is_cancel, payment_method_id, payment_plan_days))),
habits AS (
    SELECT msno, attribute, x AS habit
    FROM cells
    QUALIFY row_number() OVER (
        PARTITION BY msno, attribute
        ORDER BY occurrences DESC, transaction_date, membership_expire_date, x) = 1)
SELECT attribute, habit, count(*) AS users, sum(is_churn)::BIGINT AS churners,
       100 * avg(is_churn) AS churn_pct
FROM habits
JOIN churn_labels USING (msno)
GROUP BY attribute, habit
