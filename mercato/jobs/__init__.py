"""Runnable jobs: one function per job, each taking ``(spark, source_root)``.

``source_root`` is the folder holding the landed tables (``<name>.parquet``). Jobs that
publish tables write them under the session's warehouse folder, in a sub-folder named
after the source, and return the published table.
"""
