"""tickertide: Spark jobs for crypto market prices and social-media sentiment.

The library is a set of ``DataFrame -> DataFrame`` operators (``operators``),
column expressions (``functions``), readers and writers (``sources``),
batch jobs over landed tables (``plans``) and Structured Streaming jobs
(``streaming``). Every job is declarative so that Catalyst can prune columns,
push filters into the Parquet scan and pick join strategies.
"""

__version__ = "0.1.0"
