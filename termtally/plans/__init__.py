"""End-to-end jobs.  Every public job takes ``(spark, data_dir)`` and returns
a DataFrame; ``data_dir`` is a folder of the tables in
:mod:`termtally.sources.tables`.  Jobs that write output put it in a fresh
folder below the cluster's shared ``spark.checkpoint.dir``."""
