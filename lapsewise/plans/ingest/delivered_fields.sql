-- Every delivered data line, with each of its fields read in every format; null where malformed.
SELECT *,
       len(texts) AS width,
       [CASE WHEN regexp_full_match(f, '-?[0-9]{1,9}') THEN f::INTEGER END FOR f IN texts] AS ints,
       [CASE WHEN regexp_full_match(f, '-?[0-9]{1,18}') THEN f::BIGINT END FOR f IN texts] AS longs,
       [CASE WHEN regexp_full_match(f, '-?[0-9]{1,9}(\.[0-9]+)?') THEN f::DOUBLE END
        FOR f IN texts] AS prices,
       [CASE WHEN regexp_full_match(f, '-?[0-9]{1,18}(\.[0-9]+)?') THEN f::DOUBLE END
        FOR f IN texts] AS durations,
       [CASE WHEN regexp_full_match(f, '[1-9][0-9]{7}|[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(replace(f, '-', ''), '%Y%m%d')::DATE END FOR f IN texts] AS dates
FROM (SELECT *, [trim(f, ' ' || chr(13)) FOR f IN string_split(raw_line, ',')] AS texts
      FROM upload_lines
      WHERE line_no != 1 OR feed = 'labels')
