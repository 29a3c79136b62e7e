"""End-to-end jobs. Each takes a SparkSession and a data directory, and returns its result as a DataFrame.

Jobs that write tables take ``out_dir``, the root of a ``shelfmark.sources.store.Store``. It defaults to a new
directory under ``spark.checkpoint.dir``. Jobs that resume or merge need the same ``out_dir`` on every run.
"""
