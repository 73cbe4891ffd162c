SELECT count(*) AS row_count, min(made) AS first_date, max(made) AS last_date,
       coalesce(sum(discount), 0)::BIGINT AS net_discount,
       count(*) FILTER (discount = 0) AS same_rows,
       count(*) FILTER (discount > 0) AS discounted_rows,
       count(*) FILTER (discount < 0) AS overpaid_rows
FROM {dated_payments}
WHERE release_no = 1
