"""Jobs over a folder of stored tables: each function takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the stored tables and landed inputs, one Parquet file or
folder per table name. Jobs that write take their output location as an argument.
"""
