WITH limits (pollutant, daily_limit) AS (
    VALUES ('carbon_monoxide', 4000), ('nitrogen_dioxide', 25), ('ozone', 100),
        ('sulphur_dioxide', 40), ('fine_particles2_5', 15), ('coarse_particles10', 45)
), daily AS (
    SELECT city, pollutant, date, day, avg(measured) AS level, avg(measured) > daily_limit AS exceeded
    FROM measurements JOIN limits USING (pollutant)
    GROUP BY city, pollutant, date, day, daily_limit
), numbered AS (
    SELECT *, day - (row_number() OVER (PARTITION BY city, pollutant, exceeded ORDER BY day))::INT AS run FROM daily
)
SELECT city, pollutant, count(*) AS days, count(*) FILTER (exceeded) AS days_over,
    coalesce(max(run_length) FILTER (exceeded), 0) AS longest_run,
    max(date) FILTER (exceeded) AS last_day_over, max(level) AS worst_value
FROM (SELECT *, count(*) OVER (PARTITION BY city, pollutant, exceeded, run) AS run_length FROM numbered)
GROUP BY city, pollutant
