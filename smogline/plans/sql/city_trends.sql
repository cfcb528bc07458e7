WITH daily AS (
    SELECT city, day, avg(fine_particles2_5) AS pm25, count(*) OVER (PARTITION BY city) AS days
    FROM sound GROUP BY city, day
), slopes AS (
    SELECT a.city, a.days, (b.pm25 - a.pm25) / (b.day - a.day) AS slope
    FROM daily a JOIN daily b ON a.city = b.city AND a.day < b.day
)
SELECT city, days, median(slope) AS slope_per_day,
    count(*) FILTER (slope > 1e-6) AS rising_pairs, count(*) FILTER (slope < -1e-6) AS falling_pairs
FROM slopes WHERE days >= 3 GROUP BY city, days
