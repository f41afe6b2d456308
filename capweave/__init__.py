"""Security panels, market indices and weighted statistics on Apache Spark.

Package layers, each depending only on those listed before it:

* ``functions``: Column expressions (calendar periods, identifiers, market caps, statistics).
* ``sources``: schemas, Parquet tables, scratch storage, SQL and JDBC access.
* ``operators``: general-purpose DataFrame transformations that stay distributed under key skew.
* ``securities``, ``indices`` and ``models``: financial logic as DataFrame transformations.
* ``streaming``: the same logic applied to streaming sources.
* ``plans``: runnable jobs, each taking a SparkSession and a source directory.
"""

__version__ = "0.1.0"
