"""Jobs that write tables: each reads DataFrames, applies a plan from
``retail_lake.plans`` and writes the result with ``retail_lake.sinks``.

All table locations are arguments. Writes replace only the partitions present
in their output (or append), so reruns are safe and other days are never
deleted.
"""
