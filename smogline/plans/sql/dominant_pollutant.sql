SELECT message_id, city, date, time, aqi, max(level)::INT AS graded_aqi,
    first(pollutant ORDER BY level DESC, measured / edges[3] DESC, place) AS dominant,
    count_if(level > 3)::INT AS high_pollutants
FROM (
    SELECT *, 1 + len([edge FOR edge IN edges IF edge <= measured]) AS level
    FROM measurements JOIN (VALUES
        (1, 'carbon_monoxide', [4400, 9400, 12400, 15400]),
        (2, 'nitrogen_dioxide', [40, 70, 150, 200]),
        (3, 'ozone', [60, 100, 140, 180]),
        (4, 'sulphur_dioxide', [20, 80, 250, 350]),
        (5, 'fine_particles2_5', [10, 25, 50, 75]),
        (6, 'coarse_particles10', [20, 50, 100, 200])
    ) AS scale (place, pollutant, edges) USING (pollutant)
)
GROUP BY ALL
