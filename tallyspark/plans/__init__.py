"""Runnable queries and jobs over a data folder, each ``fn(spark, data_dir) -> DataFrame``.

* ``log_queries``     parsing, validation, counts, sketches and reports over the interaction log.
* ``store_queries``   dashboard panels and reports over the stored raw table, snapshots and archive.
* ``jobs``            batch jobs that write tables: migrations, backfill, upsert, snapshot replace,
                      archive append, purge and dump, log publishing, dashboard refresh.
* ``stream_queries``  the streaming jobs, started, drained and read back.
* ``sql``             reference SQL for the queries whose result SQL can state, used in tests.

``python -m tallyspark NAME DATA_DIR`` runs any of them.
"""
