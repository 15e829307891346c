SELECT mode_code, gridposition, position, count(*) AS starts,
       starts / sum(starts) OVER (PARTITION BY mode_code, gridposition) AS share,
       sum(starts) OVER (PARTITION BY mode_code, gridposition ORDER BY position NULLS LAST)
           / sum(starts) OVER (PARTITION BY mode_code, gridposition) AS share_or_better,
       avg(points) AS avg_points
FROM ${entries}
WHERE mode_code IN ('R', 'S') AND gridposition IS NOT NULL
GROUP BY mode_code, gridposition, position
