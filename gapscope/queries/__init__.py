"""Predefined queries over an extract folder.

Each query takes ``(spark, folder)`` and returns a DataFrame. The as-of date defaults to the
extract date. Queries that run a job write to a new scratch location in the shared folder, so they
never touch a production database. ``sql/`` has plain SQL equivalents of most queries.
"""
