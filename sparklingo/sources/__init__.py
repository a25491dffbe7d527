"""Readers and writers for dataset splits, uploaded files, snapshots and published tables."""
