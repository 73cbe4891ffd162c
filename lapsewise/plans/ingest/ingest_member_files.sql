SELECT *, (DATE '2017-02-01' - registration_init_time)::INTEGER AS registration_length
FROM (SELECT line_id, nullif(texts[1], '') AS msno, ints[2] AS city, ints[3] AS bd,
             nullif(texts[4], '') AS gender, ints[5] AS registered_via,
             dates[6] AS registration_init_time
      FROM {delivered_fields}
      WHERE feed = 'members' AND width = 6)
WHERE COLUMNS(* EXCLUDE (gender)) IS NOT NULL
