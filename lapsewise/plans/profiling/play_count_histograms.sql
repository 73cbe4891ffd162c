SELECT counter, counter_order::INTEGER AS counter_order,
       round(20 * log10(plays))::INTEGER AS bin_no,
       count(*) AS row_count, count(*) / sum(count(*)) OVER (PARTITION BY counter) AS share
FROM (SELECT unnest(['num_25', 'num_50', 'num_75', 'num_985', 'num_100', 'num_unq']) AS counter,
             unnest(range(1, 7)) AS counter_order,
             unnest([num_25, num_50, num_75, num_985, num_100, num_unq]) AS plays
      FROM user_logs)
WHERE plays > 0
GROUP BY 1, 2, 3
