-- Conformed rail counts of the latest period label.
SELECT * FROM {{rail_counts_conformed}}
WHERE period_label = (SELECT max(period_label) FROM {{rail_counts_conformed}})
