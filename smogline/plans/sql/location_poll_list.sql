SELECT lat, lon, name FROM locations ORDER BY name NULLS LAST, lat NULLS LAST, lon NULLS LAST LIMIT 10
