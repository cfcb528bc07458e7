WITH high AS (
    SELECT *, hour_start - to_hours(dense_rank() OVER (PARTITION BY city ORDER BY hour_start)) AS episode
    FROM sound WHERE aqi > 3
)
SELECT city, min(hour_start) AS start_at, max(hour_start) + INTERVAL 1 HOUR AS end_at,
    count(DISTINCT hour_start) AS hours, count(*) AS high_readings, max(aqi) AS peak_aqi,
    max(fine_particles2_5) AS peak_pm25, first(stamp ORDER BY fine_particles2_5 DESC, stamp) AS peak_at
FROM high GROUP BY city, episode HAVING count(DISTINCT hour_start) >= 3
