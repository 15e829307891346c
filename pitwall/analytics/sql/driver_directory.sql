WITH named AS (
    SELECT *, nullif(trim(nfc_normalize(fullname), ' '), '') AS spelling FROM ${entries} WHERE driverid IS NOT NULL),
counted AS (SELECT *, count(spelling) OVER (PARTITION BY driverid, spelling) AS uses FROM named)
SELECT driverid, first(spelling ORDER BY uses DESC, spelling) AS fullname, count(DISTINCT spelling) AS name_variants,
       count(*) AS entries, count(DISTINCT series_id) AS series_count, count(DISTINCT teamid) AS team_count,
       min(date) AS first_date, max(date) AS last_date
FROM counted
GROUP BY driverid
