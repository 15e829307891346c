SELECT *, printf('%d_%02d_%s.parquet', season, roundnumber, mode_code) AS file_name,
       'data/' || file_name AS staging_path
FROM ${requested_slots}
