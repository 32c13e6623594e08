"""tidemark: a Spark engine that turns landed bulk card snapshots into a USD price history.

The package is a set of DataFrame-to-DataFrame functions with I/O kept at the
edges:

* ``sources``   read the landed tables, manifests, responses and JSON files;
* ``functions`` column expressions shared by every job (JSON members, price
  text rules, time stamps, search words);
* ``operators`` the relational steps: validation, observations, history,
  daily closes, analytics, catalogue and search;
* ``plans``     batch jobs that write: the CSV log, the partitioned history,
  replays, compaction, the daily ingestion run;
* ``streaming`` Structured Streaming jobs over a landing directory.

All times are UTC.
"""

__all__ = ["session"]
