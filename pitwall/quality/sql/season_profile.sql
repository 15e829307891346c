SELECT season, count(*) AS result_rows, count(DISTINCT (${session})) AS sessions, count(DISTINCT driverid) AS drivers,
       count(*) - count(driverid) AS null_driverids, count(*) - count(position) AS missing_positions,
       count(*) - count(points) AS missing_points, sum(points) AS points, min(date) AS first_date,
       max(date) AS last_date
FROM ${stored_results}
GROUP BY season
