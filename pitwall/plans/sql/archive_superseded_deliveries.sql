WITH deliveries AS (
    SELECT 'results' AS dataset, ${session}, delivery, min(landed_at) AS arrived_at, count(*) AS n
    FROM raw_results GROUP BY ALL
    UNION ALL
    SELECT 'laps', ${session}, delivery, min(landed_at), count(*) FROM raw_laps GROUP BY ALL),
history AS (
    SELECT d.*, min(h.arrived_at) FILTER (WHERE h.delivery > d.delivery) AS superseded_at
    FROM deliveries d JOIN deliveries h USING (dataset, ${session}) GROUP BY ALL)
SELECT * EXCLUDE (n), if(superseded_at <= TIMESTAMP '2024-07-01', 0, n) AS kept_rows, n - kept_rows AS archived_rows
FROM history
