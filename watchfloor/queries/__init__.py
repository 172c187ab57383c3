"""Built-in queries. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains ``<table>.parquet`` for the four raw tables and for ``collector_records``. For
the queries in ``tables``, ``dashboard``, ``quality``, ``inventory``, ``incidents``, ``detections``
and ``models`` it can also be a warehouse, in which case they read its published tables instead of
deriving them.

Queries that write data use a new directory under ``spark.checkpoint.dir`` unless they are given a
``root``. Queries that can be expressed in SQL have an equivalent ``.sql`` file alongside them, in
DuckDB's dialect, and the tests compare the two results.
"""
