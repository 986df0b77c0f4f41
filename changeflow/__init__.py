"""changeflow: keep large keyed tables current from batches and streams of change calls, on Spark.

Modules: ``spec`` (table descriptions, audit context), ``functions`` (column rules),
``operators`` (replays, key numbering, lookups), ``sources`` (schemas, snapshots),
``plans`` (the jobs) and ``streaming`` (micro-batch application).
"""
