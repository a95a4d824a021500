"""Incremental jobs over appended landing rows (Structured Streaming).

Every job keeps its progress in a checkpoint folder, so a restarted job resumes after the last
committed batch: stateful counts restore their state store, and upserts store an unfinished batch
again, which changes nothing that was stored before.
"""
