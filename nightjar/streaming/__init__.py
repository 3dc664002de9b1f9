"""Structured Streaming jobs.

Every job reads a folder as a file stream, keeps its progress in a checkpoint
folder and writes to a sink that commits each micro-batch once, so a job can be
stopped at any point and started again (or rerun when new files land) without
losing or repeating rows.  ``run_available`` processes what has landed and
returns; a long-running deployment starts the same query with a processing-time
trigger instead.
"""
