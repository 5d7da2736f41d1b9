"""Batch jobs, with one package per layer or subject area.

Each module defines its DataFrame transformations, followed by job functions with the signature
``(spark, data_dir, ...)`` that read the input tables, write the output tables and return the result.
"""
