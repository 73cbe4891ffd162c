-- Members' dated logs in long form: one row per log and channel, null and negative values as 0.
SELECT msno, played_on, unnest(range(7)) AS channel,
       greatest(unnest([num_25, num_50, num_75, num_985, num_100, num_unq, total_secs]), 0)
           AS amount
FROM {dated_logs}
WHERE played_on IS NOT NULL AND msno IN (SELECT msno FROM members)
