"""tallyspark: Spark-native analytics for user-item interaction events.

Interaction events (user, item, interaction type, event time) arrive as JSON messages on a log.
The library decodes and validates them, keeps all-time counts per user and per item, maintains a
deduplicated raw event table and an append-only event archive, and answers the dashboard and
reporting queries over those tables. Every transform is a plain ``DataFrame -> DataFrame``
function, so the same code serves batch jobs and Structured Streaming queries.

Layout:

* ``functions``  column expressions: payload decoding, strict JSON parsing, time handling, ids.
* ``operators``  DataFrame transforms: parsing, validation, counts, reports, sketches.
* ``sources``    readers for the log (Kafka or landed files) and the stored tables.
* ``sinks``      writers: log publishing, raw-table upsert, snapshot replace, archive append/purge.
* ``streaming``  the long-running streaming jobs.
* ``plans``      runnable jobs and queries over a data folder, ``fn(spark, data_dir)``.
"""

__version__ = "0.1.0"
