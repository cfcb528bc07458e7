WITH gaps AS (
    SELECT city, lat, lon, stamp AS gap_start, lead(stamp) OVER (PARTITION BY city, lat, lon ORDER BY stamp) AS gap_end
    FROM sound
)
SELECT *, date_diff('minute', gap_start, gap_end) AS minutes,
    date_diff('hour', date_trunc('hour', gap_start), date_trunc('hour', gap_end)) - 1 - (
        SELECT count(*) FROM (SELECT DISTINCT hour_start FROM sound)
        WHERE hour_start > gap_start AND hour_start < date_trunc('hour', gap_end)
    ) AS outage_hours
FROM gaps WHERE date_diff('minute', gap_start, gap_end) > 240
