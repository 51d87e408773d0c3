"""paysift: payment-transaction analytics on Apache Spark.

The package turns a raw mobile-money transaction log into a star-schema
warehouse, derives per-sender behaviour features, trains and evaluates a
class-weighted gradient-boosted fraud classifier, scores scoring requests in
batch or with Structured Streaming, and computes dashboard statistics and
data-quality reports over the whole log.

Layout:

- ``sources``   readers with declared schemas, CSV-feed and request parsers, sinks
- ``functions`` column expressions shared by the jobs (money sums, hour of day, ...)
- ``operators`` DataFrame -> DataFrame building blocks (dedup, numbering, reports)
- ``ml``        split, encoding, model training, metrics and scoring
- ``plans``     end-to-end batch jobs (warehouse, incremental merges, refresh)
- ``streaming`` Structured Streaming jobs with checkpoints
"""

__version__ = "0.1.0"
