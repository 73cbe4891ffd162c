SELECT msno, payment_method_id, repaired_days AS payment_plan_days,
       repaired_price AS plan_list_price, actual_amount_paid, is_auto_renew, transaction_date,
       membership_expire_date, is_cancel, repaired_discount AS discount_amount, repaired
FROM {repaired_payments}
WHERE NOT repaired OR repaired_days IS DISTINCT FROM 0
