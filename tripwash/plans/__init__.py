"""End-to-end jobs composed from operators, and the report queries.

Every public job takes ``(spark, base_dir)`` -- the folder holding the trip
tables as ``<table>.parquet`` -- and returns a DataFrame.  Jobs that write
(stage outputs, sinks, published tables) write under a fresh folder below
the cluster's shared ``spark.checkpoint.dir`` unless given a target.
"""
