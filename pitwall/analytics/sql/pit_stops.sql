WITH timing AS (SELECT * FROM ${current_laps}),
out_laps AS (SELECT ${session}, driverid, lapnumber - 1 AS lapnumber, pit_out_ms, compound FROM timing),
stops AS (
    SELECT ${session}, driverid, lapnumber, teamid,
           row_number() OVER (PARTITION BY ${session}, driverid ORDER BY lapnumber)::INT AS stop_number,
           if(o.pit_out_ms > i.pit_in_ms, o.pit_out_ms - i.pit_in_ms, NULL) AS lane_ms,
           i.compound AS compound_before, o.compound AS compound_after
    FROM timing i LEFT JOIN out_laps o USING (${session}, driverid, lapnumber) WHERE i.pit_in_ms IS NOT NULL)
SELECT *, if(teamid IS NULL, NULL, median(lane_ms) OVER (PARTITION BY teamid, season)) AS team_median_ms FROM stops
