"""Reports and analyses, with one package per subject area.

Each package's modules take and return DataFrames. Its ``jobs`` module runs them on a directory of
tables through ``(spark, data_dir)`` functions, and its ``sql`` directory holds equivalent queries.
"""
