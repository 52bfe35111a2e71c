"""wordtide: word-frequency analytics for chat messages on Apache Spark.

Chat messages are filtered and published to an input topic, split into words,
counted into running totals, published as a JSON changelog, upserted into
keyed word indices and summarised as top-term lists and tag clouds.  Every
step is a DataFrame transformation or a Structured Streaming query, so the
same code runs on a laptop and on a cluster.

Subpackages:

* ``functions`` - column expressions (UTF-8 decoding, tokenising, the JSON
  wire format, font scaling).
* ``operators`` - ``DataFrame -> DataFrame`` building blocks.
* ``sources``   - table schemas, file-backed topics and index stores.
* ``streaming`` - the long-running jobs (ingest, counting, bridge, archive).
* ``plans``     - ready-made queries over a folder of tables.
"""

__version__ = "0.1.0"
