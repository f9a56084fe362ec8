"""Data I/O: declared schemas, Parquet sources, CSV exports, spreadsheet tabs and warehouse tables."""
