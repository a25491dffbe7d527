"""Lightweight MLlib models for planning and evaluating runs, each fitted in one or two passes."""
