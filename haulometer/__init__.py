"""PySpark jobs that compute operations metrics for a logistics marketplace.

The marketplace has three business lines: house moves, shared-truck freight and heavy vehicles.
Each domain package contains DataFrame transformations and a ``reports`` module that runs them
on a directory of Parquet tables. ``plans`` and ``streaming`` contain the jobs that write outputs.
"""

__version__ = "0.2.0"
