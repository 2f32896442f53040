"""Predefined queries over a directory of Parquet source tables.

Each query takes `(spark, data_dir)` and optionally `settings`, and returns a DataFrame. Queries that write data also
take `output`, which defaults to a new directory under `spark.checkpoint.dir`. Each query recomputes the fact rows
it needs, so to run several, write the fact table once and call `curbline.analysis` on it instead.
"""
