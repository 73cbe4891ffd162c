SELECT payment_method_id, payment_plan_days, is_auto_renew, is_cancel, count(*) AS row_count
FROM payments
GROUP BY ALL
