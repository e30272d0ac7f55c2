"""Structured Streaming jobs: raw files are processed as they arrive.

Each job reads its source folder with a fixed schema, applies the same
DataFrame functions as the batch jobs, and appends to a file sink whose
checkpoint records progress, so a restart neither loses nor repeats rows.
"""
