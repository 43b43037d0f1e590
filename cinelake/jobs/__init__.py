"""Runnable entry points: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding the input tables as ``<name>.parquet``.
Jobs that write outputs do so under a fresh run folder of the session's
shared checkpoint folder (see :mod:`cinelake.sources.workspace`).
"""
