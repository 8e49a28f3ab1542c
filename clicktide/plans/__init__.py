"""The analyses. Each query is a function ``(spark, base_dir) -> DataFrame``.

Every query reads the input tables from ``base_dir`` and is built from the
DataFrame-level functions next to it, which take and return DataFrames so they
also run on other sources (a streaming micro-batch, a filtered slice).
"""
