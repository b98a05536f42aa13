"""Structured Streaming versions of the ingest, Gold and load jobs.

Every stream reads delivered alert files as they land (file stream source,
declared schema) and keeps its progress in a checkpoint folder, so a stopped
job resumes where it left off. Sinks are idempotent per micro-batch: output
written from ``foreachBatch`` goes to a partition named by the micro-batch
id with dynamic partition overwrite, so a micro-batch replayed after a
failure replaces its own earlier output instead of adding to it.
"""
