SELECT * FROM ${newest_results} WHERE season BETWEEN 2021 AND 2025 AND mode_code IN ('R', 'S')
