SELECT msno,
       row_number() OVER (
           PARTITION BY msno
           ORDER BY transaction_date, membership_expire_date, release_no, payment_method_id,
                    payment_plan_days, plan_list_price, actual_amount_paid, is_auto_renew, is_cancel
       ) AS txn_no,
       release_no, payment_method_id, payment_plan_days, plan_list_price, actual_amount_paid,
       is_auto_renew, transaction_date, membership_expire_date, is_cancel
FROM {dated_payments}
