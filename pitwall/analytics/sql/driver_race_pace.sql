SELECT ${session}, driverid, count(*) AS clean_laps, median(lap_time_ms) AS median_ms,
       stddev_samp(lap_time_ms) AS stddev_ms,
       median_ms / min(median_ms) OVER (PARTITION BY ${session}) AS pace_ratio,
       rank() OVER (PARTITION BY ${session} ORDER BY median_ms)::INT AS pace_rank
FROM ${current_laps}
WHERE is_clean
GROUP BY ${session}, driverid
