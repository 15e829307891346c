WITH fetches AS (
    SELECT f.*, session_date, error IS NULL AND EXISTS (
        SELECT 1 FROM feed_deliveries h
        WHERE h.series_id = f.series_id AND h.season = f.season AND h.roundnumber = f.roundnumber
          AND h.mode_code = f.mode_code AND h.dataset = f.dataset
          AND h.error IS NULL AND h.delivery > f.delivery AND h.landed_at < f.landed_at) AS overtaken
    FROM feed_deliveries f JOIN session_schedule USING (${session}) WHERE session_date IS NOT NULL),
waits AS (
    SELECT ${session}, dataset, session_date, count(*) AS tries, count(error) AS errors,
           count(*) FILTER (overtaken) AS late,
           min(epoch_us(landed_at) - epoch_us(session_date))
               FILTER (error IS NULL AND landed_at >= session_date) / 3.6e9 AS delay
    FROM fetches GROUP BY ALL)
SELECT dataset, date_trunc('month', session_date)::DATE AS month, count(*) AS sessions,
       count(delay) AS delivered_sessions,
       sum(tries)::BIGINT AS fetches, sum(errors)::BIGINT AS failed_fetches, sum(late)::BIGINT AS out_of_order,
       median(delay) AS median_delay_hours, max(delay) AS max_delay_hours
FROM waits
GROUP BY ALL
