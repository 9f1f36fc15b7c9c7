"""State-by-year indicator panels on Spark.

The package loads survey, income, health-access and education-rate sources,
cleans and reshapes them, joins them into a (year, location) panel, and
computes conditional means, rankings, correlations, trends and regression
models. Every step is a DataFrame transformation, so Catalyst plans it and the
work scales with the cluster.

Layout:

* ``functions`` - column expressions: text parsing, guarded statistics, rounding.
* ``sources``   - parquet, CSV, JSON API responses, the table/document store, JDBC.
* ``operators`` - generic DataFrame -> DataFrame steps (clean, reshape, aggregate,
  statistics, models) that take column names as parameters.
* ``plans``     - the study: the domain's tables, predicates and jobs.
* ``streaming`` - incremental loads with Structured Streaming.

Every job of ``regiopanel.plans.jobs`` takes ``(spark, source_dir)`` and
returns a lazy DataFrame; ``python -m regiopanel <job> <source_dir> <output>``
runs one and writes its result.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
