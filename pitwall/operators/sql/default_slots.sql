-- Rounds 1 to 29, race then sprint, for each row of `seasons`.
(SELECT series_id, season, ((slot + 1) // 2)::INT AS roundnumber, if(slot % 2 = 1, 'R', 'S') AS mode_code, slot
 FROM (SELECT *, unnest(generate_series(1, 58)) AS slot FROM seasons))
