"""Film-catalogue cleaning and analytics on Apache Spark.

Raw tab-separated dumps become validated, deduplicated tables, a one-row-per-movie
master table, published copies in Parquet or a JDBC database, and reports over
the data and over the logs of timed runs.  Start with ``marquee.plans.reports``
(report jobs), ``marquee.plans.pipeline`` (clean, store, publish) and
``marquee.streaming.cleaning`` (continuous cleaning).
"""

__version__ = "0.1.0"
