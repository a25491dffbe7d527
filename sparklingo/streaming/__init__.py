"""Structured Streaming jobs that read from directories of incoming files.

Each job checkpoints its progress, so a restart neither loses nor duplicates data.
"""
