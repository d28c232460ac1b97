"""Jobs that compose operators for the four workflows and their file ingestion.

A function that takes ``(spark, data_dir)`` reads its tables from ``data_dir/NAME.parquet`` and returns its result.
Jobs that write output also take ``output_dir``, which defaults to the session's shared directory.
"""
