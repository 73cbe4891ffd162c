"""Data I/O: declared schemas, input tables, CSV ingestion and versioned outputs."""
