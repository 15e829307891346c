SELECT request_id, series_id, season, count(*) AS slots_attempted, count(*) FILTER (available) AS sessions_kept,
       min(roundnumber) FILTER (mode_code = 'R' AND NOT available) AS stop_round
FROM ${tried_slots}
GROUP BY ALL
