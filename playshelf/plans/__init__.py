"""Batch jobs.

A job takes a SparkSession and a data directory and returns a DataFrame. Jobs that persist tables
also take `output_dir`. Each job's transformation is defined next to it as a separate function that
takes DataFrames.
"""
