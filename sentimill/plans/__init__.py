"""Named jobs over a folder of Parquet tables, and folder-based entry points.

Each job function takes ``(spark, data_dir)`` and returns a DataFrame; jobs
that save models or outputs write under the session's checkpoint folder.
"""
