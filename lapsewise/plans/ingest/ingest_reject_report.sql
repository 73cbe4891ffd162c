WITH accepted AS (
    SELECT line_id FROM {ingest_payment_files}
    UNION ALL SELECT line_id FROM {ingest_log_files}
    UNION ALL SELECT line_id FROM {ingest_member_files}
    UNION ALL SELECT line_id FROM {ingest_label_files}),
classified AS (
    SELECT feed, file_name,
           CASE WHEN line_no = 1 AND feed != 'labels' THEN 'header'
                WHEN trim(coalesce(raw_line, ''), ' ' || chr(13)) = '' THEN 'blank'
                WHEN len(string_split(raw_line, ',')) != width THEN 'wrong_field_count'
                WHEN line_id IN (SELECT line_id FROM accepted) THEN 'accepted'
                ELSE 'bad_value' END AS outcome
    FROM upload_lines
    JOIN (VALUES ('payments', 9), ('user_logs', 9), ('members', 6), ('labels', 2))
        feeds(feed, width)
        USING (feed))
SELECT feed, file_name,
       count(*) FILTER (outcome != 'header') AS data_lines,
       count(*) FILTER (outcome = 'blank') AS blank,
       count(*) FILTER (outcome = 'wrong_field_count') AS wrong_field_count,
       count(*) FILTER (outcome = 'bad_value') AS bad_value,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM classified
GROUP BY feed, file_name
