SELECT DISTINCT msno,
       (msno NOT IN (SELECT msno
                     FROM {dated_payments}
                     WHERE release_no = 1 AND is_complete AND is_cancel = 0
                       AND transaction_date BETWEEN 20170201 AND 20170331
                       AND membership_expire_date >= 20170301))::INTEGER AS is_churn
FROM payments
WHERE membership_expire_date BETWEEN 20170201 AND 20170228
