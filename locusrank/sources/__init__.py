"""Data I/O: explicit schemas, delimited and Parquet inputs, data deliveries, outputs and persisted tables."""
