SELECT row_number() OVER (ORDER BY total_secs DESC)::INTEGER AS extreme_rank, total_secs,
       count(*) OVER () AS extreme_rows
FROM user_logs
WHERE abs(total_secs) > 1e10
QUALIFY extreme_rank <= 4
