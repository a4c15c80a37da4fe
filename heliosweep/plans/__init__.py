"""Predefined queries over a directory of tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write outputs accept
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
