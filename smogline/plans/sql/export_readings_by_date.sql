SELECT if(day IS NULL, 'undated', date) AS folder, count(*) AS readings, count(DISTINCT city) AS cities,
    count(*) FILTER (aqi > 3) AS high_readings, sum(length(city))::BIGINT AS city_characters,
    min(message_id) AS min_id, max(message_id) AS max_id
FROM dated GROUP BY folder
