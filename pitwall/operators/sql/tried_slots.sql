-- The requested slots up to and including the first unavailable race.
(SELECT g.*, a.found IS NOT NULL AS available
 FROM ${requested_slots} g
 LEFT JOIN (SELECT DISTINCT ${session}, true AS found FROM raw_results JOIN session_schedule USING (${session})) a
    USING (${session})
 QUALIFY slot <= coalesce(
    min(slot) FILTER (WHERE g.mode_code = 'R' AND a.found IS NULL) OVER (PARTITION BY request_id, g.season), slot))
