SELECT msno, count(*) AS date_count, min(played_on) AS date_first,
       coalesce(sum(num_25), 0)::BIGINT AS num_25_sum,
       coalesce(avg(num_25), 0) AS num_25_mean,
       coalesce(stddev_samp(num_25), 0) AS num_25_std,
       coalesce(sum(num_50), 0)::BIGINT AS num_50_sum,
       coalesce(avg(num_50), 0) AS num_50_mean,
       coalesce(stddev_samp(num_50), 0) AS num_50_std,
       coalesce(sum(num_75), 0)::BIGINT AS num_75_sum,
       coalesce(avg(num_75), 0) AS num_75_mean,
       coalesce(stddev_samp(num_75), 0) AS num_75_std,
       coalesce(sum(num_985), 0)::BIGINT AS num_985_sum,
       coalesce(avg(num_985), 0) AS num_985_mean,
       coalesce(stddev_samp(num_985), 0) AS num_985_std,
       coalesce(sum(num_100), 0)::BIGINT AS num_100_sum,
       coalesce(avg(num_100), 0) AS num_100_mean,
       coalesce(stddev_samp(num_100), 0) AS num_100_std,
       coalesce(sum(num_unq), 0)::BIGINT AS num_unq_sum,
       coalesce(avg(num_unq), 0) AS num_unq_mean,
       coalesce(stddev_samp(num_unq), 0) AS num_unq_std,
       coalesce(sum(total_secs), 0) AS total_secs_sum,
       coalesce(avg(total_secs), 0) AS total_secs_mean,
       coalesce(stddev_samp(total_secs), 0) AS total_secs_std
FROM {dated_logs}
WHERE played_on IS NOT NULL
GROUP BY msno
