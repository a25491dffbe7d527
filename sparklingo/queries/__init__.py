"""Predefined jobs and reports over a workspace directory, each a function of (spark, data_dir).

The tables are described in `sparklingo.sources.tables`. Jobs use a stub model and write to a new
directory under `spark.checkpoint.dir`. Most also accept a `work` directory to use instead, and
resume from any progress saved there. Where a result can be expressed in SQL, a constant next to
the function holds the equivalent DuckDB query, and the tests check that the two match.
"""
