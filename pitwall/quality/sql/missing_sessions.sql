WITH seasons AS (SELECT DISTINCT series_id, season FROM session_schedule WHERE season BETWEEN 2021 AND 2025),
slots AS (
    SELECT ${session}, slot, session_name IS NOT NULL AS scheduled, scheduled AND landed IS NOT NULL AS available
    FROM ${default_slots} g
    LEFT JOIN session_schedule USING (${session})
    LEFT JOIN (SELECT DISTINCT ${session}, true AS landed FROM raw_results) r USING (${session})),
stopped AS (
    SELECT *, coalesce(min(slot) FILTER (mode_code = 'R' AND NOT available)
               OVER (PARTITION BY series_id, season), 58) AS last_slot
    FROM slots)
SELECT ${session}, if(scheduled, 'no_rows', 'unscheduled') AS reason, mode_code = 'R' AS ends_season,
       if(mode_code = 'R', count(*) FILTER (available AND slot > last_slot) OVER (PARTITION BY series_id, season), 0)
           AS sessions_hidden
FROM stopped
QUALIFY slot <= last_slot AND NOT available
