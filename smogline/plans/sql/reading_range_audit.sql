SELECT message_id, 'date' AS column_name, city, date AS bad_text, NULL::DOUBLE AS bad_number
FROM dated WHERE day IS NULL
UNION ALL
SELECT message_id, 'time', city, time, NULL FROM dated WHERE clock IS NULL
UNION ALL
SELECT message_id, column_name, city, NULL, x
FROM (SELECT * REPLACE (aqi::DOUBLE AS aqi) FROM stored_readings) UNPIVOT (x FOR column_name IN (
    lat, lon, aqi, carbon_monoxide, nitrogen_monoxide, nitrogen_dioxide, ozone,
    sulphur_dioxide, fine_particles2_5, coarse_particles10, ammonia
))
WHERE NOT isfinite(x) OR NOT CASE column_name
    WHEN 'lat' THEN abs(x) <= 90 WHEN 'lon' THEN abs(x) <= 180 WHEN 'aqi' THEN x BETWEEN 1 AND 5 ELSE x >= 0 END
