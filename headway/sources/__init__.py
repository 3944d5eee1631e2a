"""Data sources and sinks: declared schemas, CSV, daily archives and the warehouse."""
