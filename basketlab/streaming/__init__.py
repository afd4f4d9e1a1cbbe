"""Incremental processing of arriving invoice lines.

Streams use Structured Streaming with a checkpoint folder, so a stopped job
resumes where it left off.  Sinks are written per micro-batch into a folder
named by the batch id, which makes a replayed batch overwrite its own output
instead of adding to it.
"""
