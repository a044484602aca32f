"""Structured Streaming jobs over the ERP change streams.

Each job reads a table folder as a file stream, keeps its progress and state in
a checkpoint folder, and writes its running result to a table; a stopped job
started again resumes from the checkpoint without skipping or recounting rows.
"""
