"""I/O for source tables, CSV exports, scratch tables and mutable tables."""
