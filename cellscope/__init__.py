"""cellscope: mobile-network session analytics on Spark DataFrames.

From logs of subscribers connecting to cellular base stations, the library
computes concurrent users per station and time slot, hourly station load,
subscriber movement between stations as a distance-weighted graph, station
rankings and how connection success varies with load.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can push filters into the scan, prune columns and
plan partial aggregation.  Modules:

* ``cellscope.functions`` - column expressions (time buckets, geography, text fields)
* ``cellscope.sources``   - typed readers and tab-separated writers
* ``cellscope.operators`` - concurrency, mobility, station quality, graph and model operators
* ``cellscope.plans``     - named end-to-end queries over a folder of tables
* ``cellscope.streaming`` - incremental versions of the main aggregates
"""

__version__ = "0.1.0"
