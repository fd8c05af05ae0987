"""Whole jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the tables, reads
what it needs with declared schemas, and returns a DataFrame.
"""
