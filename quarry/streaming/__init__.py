"""Structured Streaming jobs.

Every job keeps its progress in a checkpoint folder, so a stopped job resumes
where it left off: consumed files are never read twice.  Per-batch outputs
are written under ``batch_id=<n>`` with overwrite, so a replayed batch
replaces its own rows instead of adding to them.  Keyed running state lives in
the RocksDB state store.  ``run_*`` functions process what is available and
return; the same plans run continuously with a processing-time trigger.
"""
