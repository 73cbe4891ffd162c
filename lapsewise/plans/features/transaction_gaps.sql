SELECT * EXCLUDE (d_transaction_floored, d_expire_date_floored),
       nullif(d_transaction_floored, 0) AS d_transaction,
       nullif(d_expire_date_floored, 0) AS d_expire_date,
       d_transaction_floored, d_expire_date_floored
FROM (SELECT msno, row_number() OVER history AS txn_no, made AS transaction_date,
             expires AS membership_expire_date,
             greatest(made - lag(made) OVER history, 0)::INTEGER AS d_transaction_floored,
             greatest(expires - lag(expires) OVER history, 0)::INTEGER AS d_expire_date_floored
      FROM {dated_payments}
      WHERE release_no = 1 AND made IS NOT NULL AND expires IS NOT NULL
      WINDOW history AS (PARTITION BY msno ORDER BY made, expires))
