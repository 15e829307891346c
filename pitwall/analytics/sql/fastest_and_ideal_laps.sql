SELECT ${session}, driverid, min(lap_time_ms) AS best_ms, first(lapnumber ORDER BY lap_time_ms, lapnumber) AS best_lap,
       min(sector1_ms) FILTER (sector1_ms > 0) + min(sector2_ms) FILTER (sector2_ms > 0)
           + min(sector3_ms) FILTER (sector3_ms > 0) AS ideal_ms,
       best_ms - ideal_ms AS lost_ms,
       best_ms - min(best_ms) OVER (PARTITION BY ${session}) AS gap_ms,
       rank() OVER (PARTITION BY ${session} ORDER BY best_ms)::INT AS lap_rank
FROM ${current_laps}
WHERE is_valid
GROUP BY ${session}, driverid
