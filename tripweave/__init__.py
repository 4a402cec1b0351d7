"""tripweave: population-weighted urban mobility analytics on Spark.

Aggregated counts of app users moving between districts and between 2 km map
tiles are scaled up to the real population (estimated from gridded population
points that fall in each district polygon). The engine produces expanded trip
tables, origin-destination matrices and trip-weighted mean travel distances
for many cities and dates in one distributed run, using only the Spark
DataFrame API.

Sub-packages:

* ``functions`` - column expressions (null rules, time parsing, geometry,
  quadkeys) that stay inside Spark's JVM code generation.
* ``sources``   - readers with declared schemas, feed cleaning with
  quarantine, and partitioned sinks.
* ``operators`` - DataFrame-to-DataFrame building blocks: point-in-polygon
  joins, zonal population, expansion factors, trips, reports, feeds built
  from raw pings, graph clusters and matrix balancing.
* ``plans``     - whole jobs that take a session and a folder of tables.
* ``streaming`` - Structured Streaming versions of the ingest and trip jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
