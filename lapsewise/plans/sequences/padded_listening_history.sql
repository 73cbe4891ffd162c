SELECT msno, count(*)::INTEGER AS active_days,
       ([0 FOR i IN range(10)] || list(songs ORDER BY played_on))[-10:] AS history
FROM (SELECT msno, played_on, coalesce(sum(num_unq), 0)::BIGINT AS songs
      FROM {dated_logs}
      WHERE played_on IS NOT NULL
      GROUP BY ALL)
GROUP BY msno
