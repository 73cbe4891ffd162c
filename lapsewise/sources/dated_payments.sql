-- Both payment releases, with each date also as a real date (made, expires) or null.
SELECT *,
       CASE WHEN transaction_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(transaction_date::VARCHAR, '%Y%m%d')::DATE END AS made,
       CASE WHEN membership_expire_date BETWEEN 10000101 AND 99991231
            THEN try_strptime(membership_expire_date::VARCHAR, '%Y%m%d')::DATE END AS expires,
       plan_list_price::BIGINT - actual_amount_paid AS discount,
       (payment_method_id::BIGINT + payment_plan_days + plan_list_price + actual_amount_paid
        + is_auto_renew + transaction_date + membership_expire_date + is_cancel) IS NOT NULL
           AS is_complete
FROM (SELECT *, 1 AS release_no FROM payments
      UNION ALL BY NAME
      SELECT *, 2 AS release_no FROM payments_v2)
