"""Batch jobs over the landed tables: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet dataset per table (coins.parquet,
tweet_stream.parquet, ...). Jobs that write files put them in a fresh folder
under the shared checkpoint root and return what they wrote, read back.
"""
