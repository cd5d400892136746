"""Predefined queries over the standard tables. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to choose the paths, call the
job in ``ladderkey.jobs`` or ``ladderkey.streaming`` directly. Each module has a companion ``<module>_sql``
with simple DuckDB SQL reference implementations that the tests compare against.
"""
