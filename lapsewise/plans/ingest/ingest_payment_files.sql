SELECT *, plan_list_price - actual_amount_paid AS discount_amount,
       (plan_list_price - actual_amount_paid > 0)::INTEGER AS is_discount
FROM (SELECT line_id, nullif(texts[1], '') AS msno, ints[2] AS payment_method_id,
             ints[3] AS payment_plan_days, prices[4] AS plan_list_price,
             prices[5] AS actual_amount_paid, ints[6] AS is_auto_renew,
             dates[7] AS transaction_date, dates[8] AS membership_expire_date, ints[9] AS is_cancel
      FROM {delivered_fields}
      WHERE feed = 'payments' AND width = 9)
WHERE COLUMNS(*) IS NOT NULL
