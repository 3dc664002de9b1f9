"""End-to-end jobs.

Every job takes a session and the folder holding the input tables (one Parquet
folder per table, named ``<table>.parquet``) and returns a DataFrame.  Jobs
that write take their output location as an argument; when none is given
they use a fresh folder under the shared ``spark.checkpoint.dir``.
"""
