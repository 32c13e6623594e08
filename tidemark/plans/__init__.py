"""Batch jobs that write: the CSV log, the partitioned history, replays, compaction, ingestion."""
