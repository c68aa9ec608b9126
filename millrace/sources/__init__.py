"""Data sources: tables, incoming JSON files, dimension tables and replayed feeds."""
