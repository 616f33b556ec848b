"""Spark jobs for natural-language analytics and for processing the resulting logs.

``functions`` contains column expressions, ``operators`` DataFrame transformations, and ``sources``
readers and writers. ``jobs`` and ``streaming`` contain the pipelines that write output, and
``plans`` contains the named queries that run against a directory of tables.
"""

__version__ = "0.1.0"
