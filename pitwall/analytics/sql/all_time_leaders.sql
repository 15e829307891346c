WITH careers AS (SELECT driverid, ${statistics} FROM ${stored_results} WHERE driverid IS NOT NULL GROUP BY driverid),
metrics AS (
    SELECT unnest(['total_races', 'total_victories', 'total_podiums', 'total_sessions_started_first',
                   'sessions_with_overtake', 'total_points']) AS metric,
           driverid,
           unnest([total_races, total_victories, total_podiums, total_sessions_started_first,
                   sessions_with_overtake, round(total_points, 3)]) AS value
    FROM careers)
SELECT *, rank() OVER (PARTITION BY metric ORDER BY value DESC)::INT AS place FROM metrics WHERE value > 0
QUALIFY place <= 10
