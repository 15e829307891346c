SELECT 'bronze/' || series_id || if(folder = 'data', '/', '/laps/') || file_name AS object_key, series_id, file_id,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ${current_files}
WHERE is_session AND folder IN ('data', 'data/laps')
