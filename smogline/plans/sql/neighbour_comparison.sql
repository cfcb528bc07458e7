WITH pairs AS (
    SELECT a.city, a.lat, a.lon, a.hour_start, a.pm25 AS own, b.pm25 AS nearby, (b.city, b.lat, b.lon) AS neighbour
    FROM site_hours a JOIN site_hours b ON a.hour_start = b.hour_start AND abs(a.lat - b.lat) < 0.3
    WHERE (a.city, a.lat, a.lon) != (b.city, b.lat, b.lon) AND 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= 25
), hourly AS (
    SELECT city, lat, lon, own, avg(nearby) AS nearby FROM pairs GROUP BY city, lat, lon, hour_start, own
), partners AS (
    SELECT city, lat, lon, count(DISTINCT neighbour) AS neighbours FROM pairs GROUP BY city, lat, lon
)
SELECT city, lat, lon, count(*) AS hours, neighbours, avg(own) AS own_pm25, avg(nearby) AS nearby_pm25,
    avg(own) / nullif(avg(nearby), 0) AS ratio
FROM hourly JOIN partners USING (city, lat, lon) GROUP BY city, lat, lon, neighbours
