"""ridelens: bike-share trip and weather analytics on Spark.

The package turns raw trip records and saved weather-service replies into the
tables behind a demand dashboard: daily and hourly demand, rolling trends,
trip-duration statistics, station rankings and traffic, origin-destination
flows with quantile layers, and start-point density.

Layout:

* ``functions`` - Column expressions (parsing, calendar parts, durations, labels).
* ``sources``   - readers for the trip tables, ZIP archives, weather replies and CSV.
* ``operators`` - DataFrame-to-DataFrame transformations; they never collect rows.
* ``plans``     - runnable jobs of ``(spark, tables_root)`` that read the tables,
  chain operators and, where the job calls for it, write their output tables.
* ``streaming`` - the incremental daily-count job on Structured Streaming.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
