"""Data products: one function per product, each ``(spark, source_dir, ...) -> DataFrame``."""
