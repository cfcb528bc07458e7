SELECT date, zoom, floor(lat / degrees)::INT AS cell_row, floor(lon / degrees)::INT AS cell_col,
    count(*) AS sites, sum(readings)::BIGINT AS readings, avg(pm25) AS mean_pm25, max(aqi) AS max_aqi,
    count(*) FILTER (aqi > 3) AS high_sites
FROM (SELECT *, unnest([0, 1, 2]) AS zoom, unnest([4, 1, 0.25]::DOUBLE[]) AS degrees FROM site_days)
GROUP BY date, zoom, cell_row, cell_col
