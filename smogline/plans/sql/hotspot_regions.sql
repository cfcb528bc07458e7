WITH RECURSIVE hot AS (
    SELECT date, city, lat, lon, min(message_id) AS id FROM sound WHERE aqi > 3 GROUP BY date, city, lat, lon
), links AS MATERIALIZED (
    SELECT a.id AS here, b.id AS there FROM hot a JOIN hot b ON a.date = b.date AND abs(a.lat - b.lat) < 0.3
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin(radians(b.lat - a.lat) / 2) ^ 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2
    ))) <= 25
), reach (id, reached) AS (
    SELECT id, id FROM hot UNION SELECT id, there FROM reach JOIN links ON here = reached
), regions AS (
    SELECT reach.id, min(reached) AS region_id, count(*) AS region_sites, count(DISTINCT city) AS region_cities
    FROM reach JOIN hot ON hot.id = reached GROUP BY reach.id
)
SELECT * EXCLUDE (id) FROM hot JOIN regions USING (id)
