"""Structured Streaming jobs over landed log exports.

Sources are folders where export files land; each job reads new files only,
with the declared schema, and keeps its progress and state in a checkpoint
folder so a stopped job resumes where it stopped.  Sinks are either file
sinks (exactly once through the checkpoint) or `foreachBatch` writers that
overwrite one folder per batch id, so a re-run batch replaces its own output.
"""
