"""tarnwatch: algal-toxin risk analytics for ponds, written as Spark jobs.

The package turns landed monitoring data (field visits with lab results,
water-chemistry result files, stream-gauge files, Sentinel-2 and Landsat
pixels, scoring requests and merged feature exports) into a per-pond,
per-date feature panel, profiles it, trains and calibrates classifiers on
spatially blocked splits and ranks ponds for field sampling.

Layout:

* ``functions``  -- ``Column`` builders (parsing, spectral indices, calendar,
  risk formulas, geodesy).
* ``sources``    -- readers and cleaners for each landed table, and sinks.
* ``operators``  -- reusable relational building blocks that Spark lacks as
  one call: as-of join, grid spatial joins, rolling lookups, exact
  distributed quantiles, ranking metrics, profiling aggregates.
* ``plans``      -- the jobs a data team runs, each ``(spark, root, ...)``
  where ``root`` is a folder of ``<table>.parquet`` inputs.
* ``streaming``  -- incremental ingestion with Structured Streaming.
"""

__version__ = "0.1.0"
