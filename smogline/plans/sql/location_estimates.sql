WITH pairs AS (
    SELECT location_id, date, s.pm25 AS level, greatest(0.1, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(s.lat - p.lat) / 2) ^ 2
        + cos(radians(p.lat)) * cos(radians(s.lat)) * sin(radians(s.lon - p.lon) / 2) ^ 2
    )))) AS km
    FROM places p JOIN site_days s ON s.lat BETWEEN p.lat - 0.3 AND p.lat + 0.3
)
SELECT location_id, date, count(*) AS sites, min(km) AS nearest_km, sum(level / km ^ 2) / sum(1 / km ^ 2) AS pm25
FROM pairs WHERE km <= 30 GROUP BY location_id, date
