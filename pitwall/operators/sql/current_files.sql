(SELECT *, regexp_full_match(file_name, '[0-9]{4}_[0-9]{2}_[A-Z0-9]+\.parquet') AS is_session,
        count(*) OVER (PARTITION BY series_id, folder, file_name) AS writes
 FROM staged_files
 QUALIFY row_number() OVER (PARTITION BY series_id, folder, file_name ORDER BY modified_at DESC, file_id DESC) = 1)
