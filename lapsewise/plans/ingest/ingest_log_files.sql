SELECT line_id, texts[1] AS msno, dates[2] AS log_date, longs[3] AS num_25, longs[4] AS num_50,
       longs[5] AS num_75, longs[6] AS num_985, longs[7] AS num_100, longs[8] AS num_unq,
       durations[9] AS total_secs
FROM {delivered_fields}
WHERE feed = 'user_logs' AND width = 9 AND texts[1] != '' AND dates[2] IS NOT NULL
  AND list_bool_and([texts[i] = '' OR longs[i] IS NOT NULL FOR i IN range(3, 9)])
  AND (texts[9] = '' OR durations[9] IS NOT NULL)
