-- Rows of each table a first ridership refresh writes.
SELECT 'raw_nb_fer' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {{raw_feed_rows}} WHERE feed = 'NB_FER'
UNION ALL SELECT 'raw_nb_surface', count(*) FROM {{raw_feed_rows}} WHERE feed = 'NB_SURFACE'
UNION ALL SELECT 'raw_profil_fer', count(*) FROM {{raw_feed_rows}} WHERE feed = 'PROFIL_FER'
UNION ALL SELECT 'raw_profil_surface', count(*) FROM {{raw_feed_rows}} WHERE feed = 'PROFIL_SURFACE'
UNION ALL SELECT 'rail_counts', count(*) FROM {{rail_counts_conformed}}
UNION ALL SELECT 'surface_counts', count(*) FROM {{surface_counts_conformed}}
UNION ALL SELECT 'rail_profile', count(*) FROM {{rail_profile_conformed}}
UNION ALL SELECT 'surface_profile', count(*) FROM {{surface_profile_conformed}}
UNION ALL SELECT 'fact_daily_validations', count(*) FROM {{daily_validations_fact}}
UNION ALL SELECT 'fact_hourly_profile', count(*) FROM {{hourly_profile_fact}}
