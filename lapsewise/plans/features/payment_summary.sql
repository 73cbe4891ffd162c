SELECT msno, count(*) AS valid_rows, min(is_auto_renew) AS always_auto_renew,
       avg(discount) AS discount_mean,
       coalesce(list(DISTINCT payment_method_id ORDER BY payment_method_id)
                    FILTER (payment_method_id BETWEEN 1 AND 45), []) AS payment_methods
FROM {dated_payments}
WHERE release_no = 1 AND is_complete
GROUP BY msno
