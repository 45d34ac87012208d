"""snapwright: order-snapshot ingestion and analytics on Apache Spark.

A marketplace sends a complete snapshot of an order every time the order
changes. snapwright decodes those snapshots, keeps a replayable raw log,
resolves late, repeated and out-of-order updates to the current state of each
order, and publishes order, product, seller and shipment tables plus one wide,
date-partitioned analyst table as Parquet, in batch or as a Structured
Streaming job.
"""

__version__ = "0.1.0"
