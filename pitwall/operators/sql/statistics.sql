count(*) AS total_sessions,
count(*) FILTER (mode = 'Race') AS total_races,
count(*) FILTER (mode = 'Sprint') AS total_sprints,
count(*) FILTER (mode = 'Race' AND status = 'Finished') AS finished_races,
count(*) FILTER (mode = 'Sprint' AND status = 'Finished') AS finished_sprints,
count(*) FILTER (position = 1) AS total_victories,
count(*) FILTER (mode = 'Race' AND position = 1) AS race_victories_count,
count(*) FILTER (mode = 'Sprint' AND position = 1) AS sprint_victories_count,
sum(points) AS total_points,
sum(points) FILTER (mode = 'Race') AS total_race_points,
sum(points) FILTER (mode = 'Sprint') AS total_sprint_points,
count(*) FILTER (mode = 'Race' AND points >= 1) AS races_with_points,
count(*) FILTER (mode = 'Sprint' AND points >= 1) AS sprints_with_points,
count(*) FILTER (position <= 3) AS total_podiums,
count(*) FILTER (mode = 'Sprint' AND position <= 3) AS total_sprint_podiums,
count(*) FILTER (mode = 'Race' AND position <= 3) AS total_race_podiums,
count(*) FILTER (gridposition <= 3) AS pole_positions_count,
count(*) FILTER (mode = 'Race' AND gridposition IN (1, 2, 3)) AS race_pole_positions_count,
count(*) FILTER (mode = 'Sprint' AND gridposition IN (1, 2, 3)) AS sprint_pole_positions_count,
count(*) FILTER (gridposition = 1) AS total_sessions_started_first,
count(*) FILTER (mode = 'Race' AND gridposition = 1) AS total_races_started_first,
count(*) FILTER (mode = 'Sprint' AND gridposition = 1) AS total_sprint_started_first,
count(*) FILTER (mode = 'Race' AND gridposition <= 5) AS race_top_5_classification_count,
count(*) FILTER (mode = 'Sprint' AND gridposition <= 5) AS sprint_top_5_classification_count,
round(avg(gridposition)) + 0 AS avg_gridposition,
round(avg(gridposition) FILTER (mode = 'Race')) + 0 AS avg_race_gridposition,
round(avg(gridposition) FILTER (mode = 'Sprint')) + 0 AS avg_sprint_gridposition,
round(avg(position)) + 0 AS avg_finished_position,
round(avg(position) FILTER (mode = 'Race')) + 0 AS avg_race_finished_position,
round(avg(position) FILTER (mode = 'Sprint')) + 0 AS avg_sprint_finished_position,
count(*) FILTER (gridposition = 1 AND position = 1) AS started_and_finished_first,
count(*) FILTER (gridposition <= 3 AND position = 1) AS started_poleposition_and_finished_first,
count(*) FILTER (position > gridposition) AS finished_position_negative,
count(*) FILTER (mode = 'Race' AND position > gridposition) AS race_finished_position_negative,
count(*) FILTER (mode = 'Sprint' AND position > gridposition) AS sprint_finished_position_negative,
count(*) FILTER (position < gridposition) AS sessions_with_overtake,
count(*) FILTER (mode = 'Race' AND position < gridposition) AS races_with_overtake,
count(*) FILTER (mode = 'Sprint' AND position < gridposition) AS sprints_with_overtake,
-- Scaling before averaging keeps a mean such as 1.005 on the half, which rounding afterwards would not.
round(avg(100 * (gridposition - position))) / 100 + 0 AS avg_overtakes,
round(avg(100 * (gridposition - position)) FILTER (mode = 'Race')) / 100 + 0 AS avg_race_overtakes,
round(avg(100 * (gridposition - position)) FILTER (mode = 'Sprint')) / 100 + 0 AS avg_sprint_overtakes,
count(DISTINCT year) AS seasons_count
