WITH ranked AS (
    SELECT city, pollutant, measured, count(*) OVER (PARTITION BY city, pollutant) AS n,
        count(*) OVER (PARTITION BY city, pollutant ORDER BY measured) AS at_or_below
    FROM measurements
)
SELECT city, pollutant, count(*) AS readings,
    min(measured) FILTER (at_or_below * 100 >= n * 50) AS p50,
    min(measured) FILTER (at_or_below * 100 >= n * 90) AS p90,
    min(measured) FILTER (at_or_below * 100 >= n * 98) AS p98,
    max(measured) AS max_value
FROM ranked GROUP BY city, pollutant
