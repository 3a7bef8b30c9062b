"""strata: a config-driven bronze/silver/gold retail sales pipeline on Apache Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function or a ``Column``
builder. Only the modules in :mod:`strata.sources` touch storage. Nothing here
creates a Spark session on import or hard-codes a data location.
"""

__version__ = "0.1.0"
