"""Jobs: each function reads the tables under a folder and returns its result DataFrame.

Every job takes ``(spark, root)`` plus keyword parameters with documented defaults, so it
can run as is on a folder of ``<table>.parquet`` tables. Jobs that write take an
``out`` folder; without one they write under a fresh folder of the session's shared
checkpoint location.
"""
