"""Tag analytics and rating prediction on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
file formats and table storage, ``jobs`` and ``streaming`` the batch and streaming pipelines, and
``plans`` predefined queries over a directory of tables.
"""

__version__ = "0.1.0"
