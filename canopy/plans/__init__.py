"""Whole queries and jobs over a folder of inventory tables.

Each query function takes ``(spark, folder)`` - a session and the folder
holding ``tree_surveys.parquet`` and the other tables - and returns a lazy
DataFrame. Jobs that also write files take their output locations as
arguments and fall back to a folder under the session's checkpoint
directory.
"""
