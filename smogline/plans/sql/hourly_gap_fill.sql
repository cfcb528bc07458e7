WITH spans AS (
    SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER site) AS span, lead(pm25) OVER site AS next_pm25
    FROM site_hours WINDOW site AS (PARTITION BY city, lat, lon ORDER BY hour_start)
)
SELECT city, lat, lon, hour_start, pm25, readings, false AS filled FROM site_hours
UNION ALL
SELECT city, lat, lon, hour_start + to_hours(step), pm25 + (next_pm25 - pm25) * step / span, 0, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM spans WHERE span BETWEEN 2 AND 7)
