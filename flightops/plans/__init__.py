"""Jobs over a folder of stored tables.

Each job takes a ``SparkSession`` and the folder that holds the tables as
``<name>.parquet`` and returns its result as a DataFrame. Jobs that write
take a ``TableStore`` or make a fresh one below ``spark.checkpoint.dir``.
"""
