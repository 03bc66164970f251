-- Where each zip prefix lies.
SELECT zip_prefix, median(lat) AS lat, median(lng) AS lng
FROM geo_points
WHERE abs(lat) <= 90 AND abs(lng) <= 180
GROUP BY zip_prefix
