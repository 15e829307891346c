WITH ratios AS (
    SELECT *, lap_time_ms / median(lap_time_ms) OVER (PARTITION BY ${session}) AS ratio
    FROM ${current_laps} WHERE is_clean)
SELECT teamid, season, count(*) AS clean_laps, count(DISTINCT (${session})) AS sessions,
       quantile_cont(ratio, 0.1) AS p10, quantile_cont(ratio, 0.5) AS p50, quantile_cont(ratio, 0.9) AS p90
FROM ratios
WHERE teamid IS NOT NULL
GROUP BY ALL
