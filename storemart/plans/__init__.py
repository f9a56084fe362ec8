"""Jobs that write tables: full and quality-gated builds, the daily run, backfills and incremental updates."""
