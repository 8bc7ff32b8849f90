"""stratus: schema-agnostic Spark operators for layered (bronze, silver, gold) weather tables.

The package turns raw, repeatedly landed daily observations into trusted
summary tables.  Every operator is a DataFrame-to-DataFrame function or a
Spark job that reads and writes plain Parquet / JSON at any Hadoop path.
"""

__version__ = "0.1.0"
