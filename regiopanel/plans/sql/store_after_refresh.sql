-- The store's tables and collections after a full load.
SELECT * FROM (VALUES ('disability_stats', 'table'), ('categories', 'table'), ('indicators', 'table'),
                      ('stratifications', 'table'), ('income_data', 'table'), ('health_data', 'table'),
                      ('education_data', 'table'), ('education_data', 'collection')) AS t(name, kind)
