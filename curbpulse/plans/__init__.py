"""Predefined queries. Each takes a SparkSession and a directory of tables, and returns a DataFrame.

They run the library's jobs and reports on those tables with standard parameters. Intermediate output
goes to a new directory under ``spark.checkpoint.dir``, and streams run until all input is processed.
Most queries have an adjacent ``.sql`` file with an independent reference implementation.
"""
