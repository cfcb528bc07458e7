SELECT city, lat, lon, hour_start,
    (count(*) OVER long)::INT AS hours_24, CASE WHEN hours_24 >= 18 THEN avg(pm25) OVER long END AS pm25_24h,
    (count(*) OVER short)::INT AS hours_8, CASE WHEN hours_8 >= 6 THEN avg(ozone) OVER short END AS ozone_8h
FROM site_hours
WINDOW long AS (PARTITION BY city, lat, lon ORDER BY hour_start RANGE INTERVAL 23 HOURS PRECEDING),
    short AS (PARTITION BY city, lat, lon ORDER BY hour_start RANGE INTERVAL 7 HOURS PRECEDING)
