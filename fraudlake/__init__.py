"""Card-transaction fraud analytics on Apache Spark.

Layers
------
* ``sources``   – readers and writers: the raw history file, Bronze/Silver/Gold
  tables, the framed-Avro message feed and the model's score log.
* ``functions`` – column expressions (haversine, risk tier, stable hashes, UTC
  calendar helpers) and the flat-record Avro codec used inside Arrow batches.
* ``operators`` – DataFrame-to-DataFrame steps: data quality, features,
  alerts, reports, sampling, evaluation and the classifier.
* ``plans``     – end-to-end jobs that read a folder of tables and return a
  DataFrame, plus the Gold refresh.
* ``streaming`` – Structured Streaming jobs over the message feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
