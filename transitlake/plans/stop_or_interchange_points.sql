-- Conformed stops and interchanges stacked with a granularity tag.
SELECT id, name, town, town_code, mode, fare_zone, x_lambert93, y_lambert93, 'ARRET' AS granularity
FROM {{stops_latest}}
UNION ALL
SELECT id, name, town, town_code, dominant_mode, NULL, x_centroid, y_centroid, 'ZDC_A_CONFIRMER'
FROM {{interchanges_latest}}
