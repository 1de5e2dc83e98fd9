"""Batch jobs and reports.

Each module defines DataFrame transformations, followed by entry points that take a SparkSession and
the directory of the input tables.
"""
