"""Structured Streaming jobs over arriving survey export files and inspections.

Sources are folders of Parquet files that grow as exports arrive; every job
keeps its progress (source offsets and operator state) in a checkpoint
folder, so a stopped job resumes where it left off without losing or
repeating rows. Results are written by exactly-once sinks: the Parquet
file sink, or ``foreachBatch`` writes that are idempotent per batch id.
Whole-table results (complete-mode aggregates) are published as one
version per batch; readers take the latest complete version.

Large de-duplication state (every inspection id ever seen) is best kept in
the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which spills to local
disk and checkpoints incrementally.
"""
