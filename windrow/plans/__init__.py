"""Predefined queries over a directory of stored topics and tables.

Each query takes a SparkSession and the data directory. It runs a job or operator over the full
input, writes any job output to a scratch directory, and returns the result as a DataFrame.
"""
