(SELECT * REPLACE (
    if(isnan(position), NULL, position) AS position,
    if(isnan(gridposition), NULL, gridposition) AS gridposition,
    if(isnan(points), NULL, points) AS points)
 FROM raw_results)
