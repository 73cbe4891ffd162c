WITH logged AS (
    SELECT msno, (date_trunc('week', played_on)::DATE - DATE '2016-06-27') // 7 AS step, channel,
           ln(sum(amount) + 0.0001) AS level
    FROM {floored_member_logs}
    GROUP BY ALL),
capped AS (
    SELECT *, least((level - avg(level) OVER c) / nullif(stddev_pop(level) OVER c, 0), 2) AS z
    FROM logged
    WINDOW c AS (PARTITION BY channel)),
scaled AS (
    SELECT *, coalesce((z - min(z) OVER c) / nullif(max(z) OVER c - min(z) OVER c, 0), 0) AS share
    FROM capped
    WINDOW c AS (PARTITION BY channel)),
observed AS (SELECT msno, step, list(share ORDER BY channel) AS channels FROM scaled GROUP BY ALL)
SELECT msno, list(coalesce(channels, [0, 0, 0, 0, 0, 0, 0]) ORDER BY step) AS steps
FROM (SELECT msno, unnest(range(31)) AS step FROM (SELECT DISTINCT msno FROM observed))
LEFT JOIN observed USING (msno, step)
GROUP BY msno
