"""Jobs: plans that read the input tables, compose operators and write results.

Every job takes ``(spark, base_dir, **parameters)``: ``base_dir`` is the folder that
holds the input tables as ``<name>.parquet``. Jobs that write take an output folder
and otherwise use a fresh folder under the session's shared checkpoint directory.
"""
