WITH RECURSIVE links AS MATERIALIZED (
    SELECT a.location_id AS here, b.location_id AS there
    FROM places a JOIN places b ON b.lat BETWEEN a.lat - 0.01 AND a.lat + 0.01
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= 1
), reach (location_id, reached) AS (
    SELECT location_id, location_id FROM places UNION SELECT location_id, there FROM reach JOIN links ON here = reached
)
SELECT location_id, min(reached) AS group_id, nullif(count(reached), 0) AS group_size
FROM (SELECT DISTINCT location_id FROM locations) LEFT JOIN reach USING (location_id)
GROUP BY location_id
