WITH compared AS (
    SELECT *, [
        aqi, carbon_monoxide, nitrogen_monoxide, nitrogen_dioxide, ozone,
        sulphur_dioxide, fine_particles2_5, coarse_particles10, ammonia
    ] AS measures
    FROM sound
), marked AS (
    SELECT *, measures IS DISTINCT FROM lag(measures) OVER site AS changed
    FROM compared WINDOW site AS (PARTITION BY city, lat, lon ORDER BY stamp, message_id)
), runs AS (
    SELECT first(message_id ORDER BY stamp, message_id) AS first_message_id, city, lat, lon,
        min(stamp) AS first_at, max(stamp) AS last_at, count(*) AS readings,
        max(stamp) >= min(stamp) + INTERVAL 6 HOURS AS frozen,
        aqi, carbon_monoxide, nitrogen_monoxide, nitrogen_dioxide, ozone,
        sulphur_dioxide, fine_particles2_5, coarse_particles10, ammonia, run
    FROM (SELECT *, sum(changed::INT) OVER (PARTITION BY city, lat, lon ORDER BY stamp, message_id) AS run FROM marked)
    GROUP BY ALL
)
SELECT * EXCLUDE (run) FROM runs
