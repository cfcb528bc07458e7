WITH ordered AS (
    SELECT message_id, city, pollutant, measured, list_position([
        'carbon_monoxide', 'nitrogen_monoxide', 'nitrogen_dioxide', 'ozone',
        'sulphur_dioxide', 'fine_particles2_5', 'coarse_particles10', 'ammonia'
    ], pollutant) AS place
    FROM measurements
)
SELECT a.city, a.pollutant AS pollutant_a, b.pollutant AS pollutant_b, count(*) AS readings,
    CASE WHEN min(a.measured) < max(a.measured) AND min(b.measured) < max(b.measured)
        THEN corr(a.measured, b.measured) END AS correlation
FROM ordered a JOIN ordered b ON a.message_id = b.message_id AND a.place < b.place
GROUP BY a.city, a.pollutant, b.pollutant
HAVING count(*) >= 24
