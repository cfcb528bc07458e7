WITH levels AS (
    SELECT city, lat, lon, stamp, max(aqi) AS aqi,
        least(stamp + INTERVAL 60 MINUTES, lead(stamp) OVER (PARTITION BY city, lat, lon ORDER BY stamp)) AS until
    FROM sound GROUP BY city, lat, lon, stamp
)
SELECT city, lat, lon, moment::DATE::VARCHAR AS date, aqi, count(*) AS minutes
FROM (SELECT *, unnest(range(stamp, until, INTERVAL 1 MINUTE)) AS moment FROM levels)
GROUP BY ALL
