SELECT date, threshold,
    count(*) FILTER (aqi > threshold) AS alerts,
    count(DISTINCT city) FILTER (aqi > threshold) AS cities,
    count(DISTINCT (city, lat, lon)) FILTER (aqi > threshold) AS sites,
    alerts / count(*) AS alert_share
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS threshold FROM stored_readings)
GROUP BY date, threshold
