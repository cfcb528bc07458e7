SELECT ['city_day', 'city', 'day', 'all'][grouping(city, date) + 1] AS level, city, date,
    count(*) AS readings,
    count(DISTINCT (city, lat, lon)) AS sites,
    count(*) FILTER (aqi > 3) AS high_readings,
    max(aqi) AS max_aqi,
    avg(carbon_monoxide) AS mean_carbon_monoxide,
    avg(nitrogen_monoxide) AS mean_nitrogen_monoxide,
    avg(nitrogen_dioxide) AS mean_nitrogen_dioxide,
    avg(ozone) AS mean_ozone,
    avg(sulphur_dioxide) AS mean_sulphur_dioxide,
    avg(fine_particles2_5) AS mean_fine_particles2_5,
    avg(coarse_particles10) AS mean_coarse_particles10,
    avg(ammonia) AS mean_ammonia
FROM sound
GROUP BY CUBE (city, date)
HAVING count(*) > 0
