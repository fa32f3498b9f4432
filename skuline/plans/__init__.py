"""The catalog's queries; each takes ``(spark, source_dir)`` and reads ``<source_dir>/<table>.parquet``."""
