"""Structured Streaming jobs.

Every job reads a source table as a file stream, keeps its per-key state in
Spark's checkpointed state store (or in a versioned table for whole-capture
processing), and writes each micro-batch under a partition named by the batch
id with dynamic overwrite.  A batch replayed after a failure therefore
replaces its own output instead of adding to it, and the checkpoint's offset
log means a restart neither skips nor repeats input files.
"""
