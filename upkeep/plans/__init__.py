"""Composed pipelines and the named jobs that run them over a folder of stored tables.

Every job function takes ``(spark, folder)``: the session and the folder that
holds the stored tables as Parquet.  It returns a lazy DataFrame.
"""
