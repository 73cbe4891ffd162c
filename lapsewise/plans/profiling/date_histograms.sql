WITH events AS (
    SELECT 'registration' AS series, 1 AS bin_days, registered_on AS happened FROM {dated_members}
    UNION ALL SELECT 'expiry', 5, expires FROM {dated_payments} WHERE release_no = 1),
binned AS (
    SELECT *, round((happened - DATE '1970-01-01') / bin_days)::BIGINT AS bin_no
    FROM events WHERE happened IS NOT NULL),
axis AS (
    SELECT series, bin_days, unnest(generate_series(min(bin_no), max(bin_no))) AS bin_no
    FROM binned GROUP BY series, bin_days)
SELECT series, DATE '1970-01-01' + (bin_no * bin_days)::INT AS bin_center, bin_days,
       count(happened) AS row_count
FROM axis LEFT JOIN binned USING (series, bin_days, bin_no)
GROUP BY ALL
