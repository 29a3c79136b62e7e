"""Book catalog preparation, analytics and recommendations on Apache Spark.

* ``functions``: column expressions.
* ``operators``: reusable DataFrame transformations.
* ``sources``: table readers, CSV import/export and persisted results.
* ``streaming``: Structured Streaming jobs that keep persisted results up to date.
* ``plans``: end-to-end jobs, each taking a SparkSession and a data directory.
"""

__version__ = "0.1.0"
