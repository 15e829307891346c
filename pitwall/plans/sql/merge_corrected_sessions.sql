WITH offered AS (SELECT * FROM ${newest_results}),
offers AS (SELECT ${session}, max(delivery) AS offer FROM raw_results GROUP BY ALL),
held AS (SELECT ${session}, max(delivery) AS held, count(*) AS held_rows FROM driver_results GROUP BY ALL),
outcome AS (
    SELECT ${session}, count(*) AS kept_rows, max(delivery) AS delivery_after, sum(points) AS points_after
    FROM ${merged} GROUP BY ALL)
SELECT ${session},
       CASE WHEN offer IS NULL THEN 'untouched' WHEN session_name IS NULL THEN 'unscheduled'
            WHEN held_rows IS NULL THEN 'inserted' WHEN offer > held.held THEN 'replaced' ELSE 'stale' END AS action,
       coalesce(held_rows, 0) AS rows_before, coalesce(kept_rows, 0) AS rows_after, delivery_after, points_after
FROM offers FULL JOIN held USING (${session})
LEFT JOIN session_schedule USING (${session})
LEFT JOIN outcome USING (${session})
