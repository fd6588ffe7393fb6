"""The jobs. Each public job is a function of ``(spark, root)`` that reads the input
tables under ``root`` and returns a DataFrame; the logic behind it is exposed as
functions of DataFrames so that it runs the same on any source.
"""
