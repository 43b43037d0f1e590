"""cinelake: film and media-catalog analytics on Spark.

The package turns raw catalog and film-credit files plus stored API responses
into cleaned tables, bridge tables, a star schema and a set of reports, using
DataFrame operators built on Spark's own functions.

Layout:
    functions  -- Column-level helpers (parsing, normalization, labels)
    operators  -- reusable DataFrame -> DataFrame operators
    sources    -- readers, writers, table catalog and the shared workspace
    plans      -- the catalog and movies pipelines and the dashboard analyses
    streaming  -- Structured Streaming versions of the incremental jobs
    jobs       -- runnable entry points taking (spark, tables_dir)
"""

__version__ = "0.1.0"
