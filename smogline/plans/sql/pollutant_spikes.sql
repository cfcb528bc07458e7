WITH medians AS (
    SELECT city, lat, lon, pollutant, list_sort(list(measured))[(count(*) + 1) // 2] AS usual
    FROM measurements GROUP BY city, lat, lon, pollutant HAVING count(*) >= 24
), spreads AS (
    SELECT city, lat, lon, pollutant, usual, list_sort(list(abs(measured - usual)))[(count(*) + 1) // 2] AS spread
    FROM measurements JOIN medians USING (city, lat, lon, pollutant) GROUP BY city, lat, lon, pollutant, usual
)
SELECT message_id, pollutant, city, measured, usual, spread, (measured - usual) / spread AS score
FROM measurements JOIN spreads USING (city, lat, lon, pollutant)
WHERE spread > 0 AND measured - usual > 10 * spread
