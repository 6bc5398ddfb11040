"""Composite jobs: the daily pipeline, snapshots, incremental refreshes and the named
entry points (one function of (spark, tables_dir) per job)."""
