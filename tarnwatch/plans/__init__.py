"""Jobs a data team runs.  Each takes ``(spark, root, ...)``, where ``root`` is a
folder holding the landed tables as ``<name>.parquet``, and returns a DataFrame."""
