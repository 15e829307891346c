WITH cars AS (SELECT *, count(*) AS copies FROM ${stored_results} GROUP BY ALL),
marked AS (
    SELECT *, count(*) OVER (PARTITION BY ${session}, position) AS in_place,
           count(*) OVER (PARTITION BY ${session}, driverid) AS seats,
           count(position) OVER (PARTITION BY ${session}) AS placed
    FROM cars)
SELECT ${session}, sum(copies)::BIGINT AS result_rows, result_rows - count(*) AS repeated_rows,
       count(*) FILTER (position = 1) AS winners,
       count(*) FILTER (position IS NULL) AS unclassified,
       count(DISTINCT position) FILTER (in_place > 1) AS shared_positions,
       count(position) - count(DISTINCT position) FILTER (position = floor(position) AND position BETWEEN 1 AND placed)
           AS vacant_positions,
       count(*) FILTER (driverid IS NULL) AS unknown_drivers,
       count(DISTINCT driverid) FILTER (seats > 1) AS doubled_drivers,
       winners = 1
           AND repeated_rows + shared_positions + vacant_positions + unknown_drivers + doubled_drivers = 0 AS sound
FROM marked
GROUP BY ${session}
