"""Structured Streaming forms of the job.

Record and completion tables are read as file streams; landed JSON files
are picked up from a landing folder as they arrive, oldest first.  Row-wise
steps (prepare, decode, split by content hash) append to exactly-once file
sinks; running counts keep their totals in checkpointed aggregation state
and rewrite a small result table after every batch.
"""
