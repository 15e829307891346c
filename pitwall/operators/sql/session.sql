series_id, season, roundnumber, mode_code
