"""Structured Streaming jobs: de-duplicating ingests and continuously maintained aggregates.

Every stream keeps its progress in a checkpoint folder, so a stopped job resumes from the
last committed micro-batch without loss or double counting.
"""
