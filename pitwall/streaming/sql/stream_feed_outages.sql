WITH marked AS (
    SELECT *, landed_at > lag(landed_at)
               OVER (PARTITION BY series_id, dataset ORDER BY landed_at) + INTERVAL 30 MINUTES AS fresh
    FROM feed_deliveries WHERE error IS NOT NULL),
numbered AS (SELECT *, count(*) FILTER (fresh) OVER (PARTITION BY series_id, dataset ORDER BY landed_at) AS outage
    FROM marked)
SELECT series_id, dataset, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS failures,
       count(DISTINCT (${session})) AS sessions
FROM numbered
GROUP BY series_id, dataset, outage
