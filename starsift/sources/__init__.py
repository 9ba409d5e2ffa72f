"""Data sources and sinks: export files, Parquet tables, CSV reports and stores."""
