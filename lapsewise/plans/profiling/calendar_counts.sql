WITH events AS (
    SELECT 'registration' AS series, registered_on AS happened FROM {dated_members}
    UNION ALL SELECT 'transaction', made FROM {dated_payments} WHERE release_no = 1
    UNION ALL SELECT 'expiry', expires FROM {dated_payments} WHERE release_no = 1
    UNION ALL SELECT 'log', played_on FROM {dated_logs})
SELECT series, calendar_unit, bucket, count(*) AS row_count
FROM (SELECT series, 'day' AS calendar_unit, strftime(happened, '%Y-%m-%d') AS bucket FROM events
      UNION ALL
      SELECT series, 'weekday', strftime(happened, '%a') FROM events
      UNION ALL
      SELECT series, 'month', strftime(happened, '%b')
      FROM events
      WHERE happened < DATE '2017-01-01'
        AND (series != 'registration' OR happened > DATE '2004-12-31')
        AND (series != 'expiry' OR happened > DATE '2015-01-01'))
WHERE bucket IS NOT NULL
GROUP BY ALL
