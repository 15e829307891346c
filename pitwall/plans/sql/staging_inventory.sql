SELECT series_id, folder, file_name, octet_length(content) AS size_bytes, modified_at, writes, is_session,
       if(is_session, file_name[1:4], NULL)::INT AS season,
       if(is_session, file_name[6:7], NULL)::INT AS roundnumber,
       if(is_session, file_name[9:-9], NULL) AS mode_code,
       count(*) OVER (PARTITION BY series_id, folder) AS files_in_folder
FROM ${current_files}
