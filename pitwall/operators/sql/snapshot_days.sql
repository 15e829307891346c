(SELECT DISTINCT date::DATE AS date_ref FROM driver_results
 WHERE date IS NOT NULL AND year BETWEEN 2001 AND year(make_timestamp(epoch_us(now()))))
