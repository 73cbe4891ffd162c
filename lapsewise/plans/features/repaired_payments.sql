-- The first release's payments, each with its plan details also as they are after repair.
SELECT *, coalesce(discount < 0, false) AS repaired,
       CASE WHEN discount < 0 THEN actual_amount_paid ELSE plan_list_price END AS repaired_price,
       CASE WHEN discount < 0 THEN 0 ELSE discount END AS repaired_discount,
       CASE WHEN -discount = 35 THEN 7
            WHEN -discount IN (100, 119, 129, 131, 134, 149, 150) THEN 30
            WHEN -discount = 300 THEN 60
            WHEN -discount = 400 THEN 80
            WHEN -discount IN (447, 450, 480) THEN 90
            WHEN -discount IN (536, 799, 894, 930) THEN 180
            WHEN -discount = 1788 THEN 365
            ELSE payment_plan_days END AS repaired_days
FROM {dated_payments}
WHERE release_no = 1
