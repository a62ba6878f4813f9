SELECT seq, o.host, o.ts, temp_c, sky, wind_kmh, compass, o.error
FROM {{weather_observations}} o JOIN {{weather_features}} USING (seq)
WHERE o.source = 'weather_city'
