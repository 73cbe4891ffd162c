SELECT msno, date_trunc('week', played_on)::DATE AS week_start, count(*) AS log_rows,
       sum(greatest(COLUMNS('^num_.*'), 0))::BIGINT AS "\0",
       sum(greatest(total_secs, 0)) AS total_secs
FROM {dated_logs}
WHERE played_on IS NOT NULL
GROUP BY 1, 2
