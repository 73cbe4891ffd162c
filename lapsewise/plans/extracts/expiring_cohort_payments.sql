SELECT *
FROM payments
WHERE msno IN (SELECT msno FROM payments WHERE membership_expire_date BETWEEN 20170201 AND 20170228)
