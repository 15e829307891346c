SELECT ${session}, min(landed_at) FILTER (dataset = 'results') AS results_at,
       min(landed_at) FILTER (dataset = 'laps') AS laps_at,
       if(count(DISTINCT dataset) = 2, 'ready', min(dataset) || '_only') AS state,
       if(state = 'ready', greatest(results_at, laps_at), NULL) AS ready_at
FROM feed_deliveries
WHERE error IS NULL AND dataset IN ('results', 'laps')
GROUP BY ${session}
