SELECT name, count(DISTINCT location_id) AS location_count, count(DISTINCT message_id) AS readings,
    count(DISTINCT message_id) FILTER (aqi > 3) AS high_readings, max(date) AS last_date
FROM locations LEFT JOIN stored_readings ON city = name
WHERE name IS NOT NULL GROUP BY name
