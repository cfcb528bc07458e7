WITH sites AS (
    SELECT city, lat, lon, count(*) AS readings FROM stored_readings
    WHERE abs(lat) <= 90 AND abs(lon) <= 180 GROUP BY city, lat, lon
), candidates AS (
    SELECT s.city, s.lat, s.lon, location_id, 2 * 6371 * asin(least(1, sqrt(
        sin(radians(p.lat - s.lat) / 2) ^ 2
        + cos(radians(s.lat)) * cos(radians(p.lat)) * sin(radians(p.lon - s.lon) / 2) ^ 2
    ))) AS distance_km
    FROM sites s JOIN places p ON p.name = s.city
    WHERE distance_km <= 10
    QUALIFY row_number() OVER (PARTITION BY s.city, s.lat, s.lon ORDER BY distance_km, location_id) = 1
)
SELECT * FROM sites LEFT JOIN candidates USING (city, lat, lon)
