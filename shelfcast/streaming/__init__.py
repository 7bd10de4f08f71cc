"""Streaming jobs that incrementally update tables as files land in an input table's directory.

Corrections can arrive arbitrarily late, so a watermark could never evict streaming state. State is
stored in partitioned tables instead, and each micro-batch rewrites only the affected partitions. All
updates are idempotent, so replaying a micro-batch after a restart neither drops nor duplicates rows.

Each run processes the files that arrived since the last run with the same output directory, then
stops unless its ``TriggerConfig`` enables polling. Use a separate output directory for each job.
"""
