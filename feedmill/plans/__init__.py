"""Prebuilt jobs over a feed of tweets.

Each job is a function that takes DataFrames, feeds and output paths. It has a matching query
function that takes ``(spark, sf_dir)``, runs the job with default settings on the tables in
``sf_dir`` and writes its output to a new directory under ``spark.checkpoint.dir``. Where the query
can be expressed in DuckDB, a ``*_SQL`` constant holds the reference SQL and the tests compare the
two results.
"""
