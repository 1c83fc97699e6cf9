"""railyard: Spark jobs for rail timetable (GTFS) and realtime delay (GTFS-Realtime) feeds.

The package turns raw feed objects into bronze, silver and gold Parquet tables and answers
delay questions over them. Every step is a DataFrame or Structured Streaming job:

- ``sources``: reading stored objects and tables, the timetable in effect on a day.
- ``functions``: column expressions (terminal names, epochs, local days, clock times).
- ``operators``: decoding, parsing, dimensions, fact, delay metrics, checks and reports.
- ``sinks``: partition-replacing and table-replacing writes.
- ``plans``: the batch jobs (ingest, gold build, daily run, backfill).
- ``streaming``: incremental jobs over arriving snapshots.
"""

__version__ = "0.1.0"
