"""Parlance: conversation-insight jobs on Apache Spark.

Turns chat transcripts and other text into searchable insights: a language
model summarises each row (fixed prompt, a prompt file reloaded while the job
runs, or a prompt chosen by key from a versioned catalog), the summary is
embedded, and documents are written to a search index in bulk.  Around that
core sit the batch and streaming jobs a data team needs to run it: message
deduplication and validation, prompt-catalog history, bulk-delivery
reconciliation, index maintenance and vector search.

Every job is a composition of DataFrame operations.  Model calls are the only
Python hot path and run in Arrow-batched iterator pandas UDFs.
"""

__all__ = ["session"]
