SELECT lag_hours, a.aqi AS from_aqi, b.aqi AS to_aqi, count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY lag_hours, a.aqi) AS probability
FROM (SELECT *, unnest([1, 6, 24]) AS lag_hours FROM site_hours) a
JOIN site_hours b
    ON a.city = b.city AND a.lat = b.lat AND a.lon = b.lon AND b.hour_start = a.hour_start + to_hours(lag_hours)
GROUP BY lag_hours, a.aqi, b.aqi
