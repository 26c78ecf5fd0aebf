"""sensorlake: air-quality sensor feeds turned into analysis-ready tables with Spark.

The library moves hourly readings for many monitoring points through three layers:

* raw: one nested API document per site and batch day (``sources.raw``),
* processed: flat, validated, local-time readings as ZSTD Parquet (``plans.stages.clean``),
* warehouse: one row per (ts_local, lat, lon), whole local days replaced per load
  (``plans.stages.load``).

Everything is expressed with the DataFrame API so that Catalyst plans the work; the
only executor-side Python is I/O (the HTTP fetch).
"""

__all__ = ["schemas"]
