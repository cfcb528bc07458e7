SELECT date, (row_number() OVER (PARTITION BY date ORDER BY round(avg(pm25), 6) DESC, city))::INT AS place,
    city, avg(pm25) AS mean_pm25, count(*) AS site_hours
FROM site_hours
GROUP BY date, city
HAVING count(*) >= 6
QUALIFY place <= 10
