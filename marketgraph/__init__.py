"""marketgraph: marketplace event and graph analytics on Apache Spark.

Users view (``VUES``), like (``AIME``) and buy (``ACHAT``) products that
sellers offer.  From a table or a stream of such events the package computes
sliding-window activity counts with a watermark, builds a user-product-seller
property graph, publishes consistent graph snapshots per micro-batch and
answers the dashboard and audit questions that a marketplace data team asks.

Layout:

* ``functions``  column expressions and constants shared by every job
* ``sources``    readers and writers: tables, landed JSON files, graph CSV
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      runnable queries of ``(spark, folder) -> DataFrame``
* ``streaming``  Structured Streaming jobs with checkpoints
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
