(SELECT DISTINCT * FROM ${stored_results})
