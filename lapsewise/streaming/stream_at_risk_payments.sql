SELECT msno, made AS transaction_date, expires AS membership_expire_date, payment_method_id,
       is_cancel, city, registered_via
FROM {dated_payments}
LEFT JOIN members USING (msno)
WHERE release_no = 1 AND is_auto_renew = 0
  AND expires BETWEEN DATE '2017-02-01' AND DATE '2017-02-28'
