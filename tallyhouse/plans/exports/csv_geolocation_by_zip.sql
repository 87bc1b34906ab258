WITH points AS (
    SELECT v[1] AS zip_prefix, try_cast(v[2] AS DOUBLE) AS lat, try_cast(v[3] AS DOUBLE) AS lng
    FROM ({{typed_lines}})
    WHERE target = 'geolocation'
)
SELECT zip_prefix, count(*) AS point_count, avg(lat) AS mean_lat, avg(lng) AS mean_lng
FROM points
WHERE zip_prefix != '' AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
GROUP BY zip_prefix
