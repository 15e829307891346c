WITH seasons AS (SELECT DISTINCT series_id, season FROM feed_deliveries WHERE dataset = 'laps'),
landed AS (
    SELECT ${session}, delivery, count(*) AS lap_rows FROM raw_laps GROUP BY ${session}, delivery
    QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session})),
errors AS (SELECT ${session}, count(error) AS failures FROM feed_deliveries WHERE dataset = 'laps' GROUP BY ALL),
slots AS (
    SELECT ${session}, delivery, lap_rows, coalesce(failures, 0) AS failed_fetches,
           CASE WHEN slot > min(slot) FILTER (mode_code = 'R' AND (session_name IS NULL OR lap_rows IS NULL))
                            OVER (PARTITION BY series_id, season) THEN 'not_attempted'
                WHEN session_name IS NULL THEN 'missing'
                WHEN lap_rows IS NOT NULL THEN 'loaded'
                WHEN failures > 0 THEN 'failed' ELSE 'missing' END AS outcome
    FROM ${default_slots} g
    LEFT JOIN session_schedule USING (${session})
    LEFT JOIN landed USING (${session})
    LEFT JOIN errors USING (${session}))
SELECT ${session}, outcome, if(outcome = 'loaded', delivery, NULL) AS delivery,
       if(outcome = 'loaded', lap_rows, 0) AS lap_rows, failed_fetches
FROM slots
