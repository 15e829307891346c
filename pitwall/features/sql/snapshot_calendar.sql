SELECT year, date::DATE AS dt_ref, strftime(dt_ref, '%Y-%m-%d') AS dt_text, count(DISTINCT (${session})) AS sessions,
       row_number() OVER (PARTITION BY year ORDER BY dt_ref)::INT AS day_number
FROM driver_results
WHERE date IS NOT NULL AND year BETWEEN 2001 AND year(make_timestamp(epoch_us(now())))
GROUP BY year, dt_ref
ORDER BY year, dt_ref
