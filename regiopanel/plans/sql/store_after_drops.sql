-- The store after dropping the categories table and the education collection.
SELECT * FROM (VALUES ('disability_stats', 'table'), ('indicators', 'table'), ('stratifications', 'table'),
                      ('income_data', 'table'), ('health_data', 'table'), ('education_data', 'table')) AS t(name, kind)
