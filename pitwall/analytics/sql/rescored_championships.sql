WITH awards AS (
    SELECT 'R' AS mode_code, unnest(generate_series(1, 10)) AS position,
           unnest([25, 18, 15, 12, 10, 8, 6, 4, 2, 1]) AS award
    UNION ALL
    SELECT 'S', unnest(generate_series(1, 8)), unnest(generate_series(8, 1, -1))),
totals AS (
    SELECT series_id, season, driverid, round(coalesce(sum(points), 0), 3) AS actual_points,
           coalesce(sum(award), 0)::BIGINT AS rescored_points
    FROM ${entries} e LEFT JOIN awards USING (mode_code, position)
    WHERE mode_code IN ('R', 'S') AND driverid IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY series_id, season ORDER BY actual_points DESC)::INT AS actual_standing,
           rank() OVER (PARTITION BY series_id, season ORDER BY rescored_points DESC)::INT AS rescored_standing
    FROM totals),
titles AS (
    SELECT series_id, season, list_sort(list(driverid) FILTER (actual_standing = 1))
           <> list_sort(list(driverid) FILTER (rescored_standing = 1)) AS title_changed
    FROM ranked GROUP BY ALL)
SELECT * FROM ranked JOIN titles USING (series_id, season)
