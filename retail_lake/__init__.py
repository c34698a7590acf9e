"""Retail lake: a daily retail data flow expressed as Spark DataFrame jobs.

Layers:

* ``sources``   readers for the raw and curated tables, the fetched API pages and
                the paged product API itself;
* ``functions`` column expressions shared by the jobs (prices, paths, UTC time
                parts, seeded hash draws);
* ``operators`` reusable DataFrame operators (pick one row per key, as-of lookup
                by day, runs of consecutive days, rule suites);
* ``plans``     the jobs themselves, each a pure ``DataFrame -> DataFrame``
                transform plus a ``*_query(spark, data_dir)`` entry point;
* ``sinks``     partitioned table writes (create, dynamic partition overwrite,
                append by name);
* ``streaming`` Structured Streaming versions of the landing, sales and stock
                jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
