"""Search-engine optimisation jobs for large multilingual shops, on Apache Spark.

``sources`` reads and writes tables, ``functions`` provides column expressions, ``operators`` provides
DataFrame transformations, ``streaming`` updates tables incrementally as data arrives, and ``plans``
composes them into jobs that run on a directory of tables.
"""

from serpsmith.settings import Settings, Shop, load_settings

__all__ = ["Settings", "Shop", "load_settings"]
