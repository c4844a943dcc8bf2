"""Named queries over a folder of tables.

Each query is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``conn_log``, ``raw_lines``,
``station_kpi``, ``station_hour_kpi``, ``load_history``, each a Parquet
folder named ``<table>.parquet``) and returns a lazy DataFrame.  Where a
query's result can be stated in plain SQL, the SQL sits beside it as a
constant named ``<QUERY>_SQL``, written over views named after the tables.
"""
