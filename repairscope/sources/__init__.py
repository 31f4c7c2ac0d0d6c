"""Readers and writers: landed files, CSV, JSON, stored pages and tables."""
