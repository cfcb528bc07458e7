WITH dated AS (
    SELECT *,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date NOT LIKE '0000%'
            THEN try_cast(date AS DATE) END AS day,
        CASE WHEN regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]') THEN try_cast(time AS TIME) END AS clock
    FROM stored_readings
), sound AS (
    SELECT *, day + clock AS stamp, date_trunc('hour', day + clock) AS hour_start
    FROM dated
    WHERE day IS NOT NULL AND clock IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND aqi BETWEEN 1 AND 5
        AND list_bool_and([isfinite(x) AND x >= 0 FOR x IN [
            carbon_monoxide, nitrogen_monoxide, nitrogen_dioxide, ozone,
            sulphur_dioxide, fine_particles2_5, coarse_particles10, ammonia
        ]])
), measurements AS (
    SELECT * FROM sound UNPIVOT (measured FOR pollutant IN (
        carbon_monoxide, nitrogen_monoxide, nitrogen_dioxide, ozone,
        sulphur_dioxide, fine_particles2_5, coarse_particles10, ammonia
    ))
), site_hours AS (
    SELECT city, lat, lon, date, hour_start, count(*) AS readings, max(aqi) AS aqi,
        avg(fine_particles2_5) AS pm25, avg(ozone) AS ozone
    FROM sound GROUP BY city, lat, lon, date, hour_start
), site_days AS (
    SELECT city, lat, lon, date, count(*) AS readings, max(aqi) AS aqi, avg(fine_particles2_5) AS pm25
    FROM sound GROUP BY city, lat, lon, date
), places AS (
    SELECT DISTINCT * FROM locations WHERE abs(lat) <= 90 AND abs(lon) <= 180
)
