(SELECT DISTINCT *,
        coalesce(lap_time_ms > 0 AND deleted IS NOT TRUE, false) AS is_valid,
        coalesce(lap_time_ms > 0 AND deleted IS NOT TRUE AND lapnumber > 1 AND trackstatus = '1'
                 AND pit_in_ms IS NULL AND pit_out_ms IS NULL, false) AS is_clean
 FROM raw_laps
 QUALIFY delivery = max(delivery) OVER (PARTITION BY ${session}))
