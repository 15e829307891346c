WITH wanted AS (SELECT ${session}, count(*) AS requests FROM ${tried_slots} WHERE available GROUP BY ALL)
SELECT ${session}, requests, delivery, count(*) AS result_rows, eventname
FROM wanted JOIN ${newest_results} n USING (${session})
GROUP BY ALL
