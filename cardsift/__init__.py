"""Card-fraud analytics on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``models`` the trained ranking models, ``plans`` the batch jobs built from them
and ``streaming`` the streaming jobs. ``cardsift.jobs`` lists every job that runs on a directory
of input tables.
"""

__version__ = "0.2.0"
