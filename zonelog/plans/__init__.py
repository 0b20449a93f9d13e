"""Named jobs. Each is a function of ``(spark, data_dir)`` that reads the
tables stored under ``data_dir`` and returns a DataFrame; jobs that also write
reports take an optional output folder.
"""
