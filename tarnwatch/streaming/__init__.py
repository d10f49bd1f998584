"""Incremental ingestion with Structured Streaming.

Landed files are read as a file stream.  Each micro-batch is cleaned as in the
batch jobs, reduced to one row per key, and written as that batch's slice of
a change log (``changes/batch_id=N/attempt=...``) followed by a commit marker.
A batch replayed after a failure writes a new attempt beside the old one and
nothing is deleted; only committed attempts are read, and a repeated attempt
holds the same rows.  The current table is the change log reduced by the
batch jobs' own merge rule, which is associative and idempotent, so batches
may arrive in any order, late results still apply, and a restart neither
loses nor doubles a result.  A snapshot (``compact_chemistry``,
``compact_visits``) writes the reduced log as a new folder; readers then use
the latest snapshot plus the batches after it.
"""
