"""Incremental loads driven by file streams.

Every job here reads a landing folder as a Structured Streaming file source
with a declared schema and ``trigger(availableNow=True)``: one call takes the
files that arrived since the previous call, in micro-batches, and stops. The
stream's checkpoint records which files were taken, so a stopped run resumes
without skipping or repeating a file. ``foreachBatch`` is at-least-once, so
each batch writes to a folder named by its batch id with overwrite, and
merged tables get a new version of only the partitions a batch touched. Older
versions stay on disk until the owner of the state folder removes them.
"""
