"""Predefined queries and jobs that run against an archive folder.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write
output also take ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
