WITH labels AS (
    UNPIVOT (
        SELECT zip_prefix, nullif(lower(trim(geo_city, ' ')), '') AS geo_city, geo_state, macro_region
        FROM geo_points
    ) ON geo_city, geo_state, macro_region INTO NAME kind VALUE label
),
most_frequent AS (
    SELECT zip_prefix, kind, label
    FROM (SELECT *, count(*) AS uses FROM labels GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY zip_prefix, kind ORDER BY uses DESC, label) = 1
)
SELECT zip_prefix, points, lat, lng,
       max(label) FILTER (kind = 'geo_city') AS geo_city,
       max(label) FILTER (kind = 'geo_state') AS geo_state,
       max(label) FILTER (kind = 'macro_region') AS macro_region
FROM (SELECT zip_prefix, count(*) AS points FROM geo_points WHERE zip_prefix IS NOT NULL GROUP BY 1)
LEFT JOIN zip_positions USING (zip_prefix)
LEFT JOIN most_frequent USING (zip_prefix)
GROUP BY ALL
