SELECT series_id, folder, file_name, folder = 'data' AS published,
       if(folder = 'data', 'bronze/' || series_id || '/' || file_name, NULL) AS object_key,
       octet_length(content) AS size_bytes, sha256(content) AS sha256
FROM ${current_files}
