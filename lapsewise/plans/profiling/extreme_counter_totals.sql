WITH sums AS (
    SELECT msno, counter, sum(plays) AS total, TRY_CAST(sum(plays) AS BIGINT) IS NULL AS overflows
    FROM (UNPIVOT user_logs ON num_25, num_50, num_75, num_985, num_100, num_unq
          INTO NAME counter VALUE plays)
    GROUP BY msno, counter)
SELECT msno, counter, total::DOUBLE AS total, overflows
FROM sums
QUALIFY overflows
     OR row_number() OVER (PARTITION BY overflows ORDER BY abs(sums.total) DESC, msno, counter) <= 100
