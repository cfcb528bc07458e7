WITH daily AS (
    SELECT city, isodow(day) >= 6 AS weekend, hour(stamp)::INT AS hour_of_day, count(*) AS n,
        count(*) FILTER (aqi > 3) AS high, avg(fine_particles2_5) AS pm25, avg(nitrogen_dioxide) AS no2,
        avg(ozone) AS o3
    FROM sound GROUP BY city, day, hour_of_day
)
SELECT city, weekend, hour_of_day, sum(n)::BIGINT AS readings, count(*) AS days, sum(high) / sum(n) AS high_share,
    avg(pm25) AS mean_pm25, avg(no2) AS mean_no2, avg(o3) AS mean_ozone
FROM daily GROUP BY city, weekend, hour_of_day
