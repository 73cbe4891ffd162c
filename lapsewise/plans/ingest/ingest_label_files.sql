SELECT line_id, file_name, texts[1] AS msno, ints[2] AS is_churn
FROM {delivered_fields}
WHERE feed = 'labels' AND width = 2 AND texts[1] != '' AND texts[2] IN ('0', '1')
