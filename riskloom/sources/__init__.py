"""Readers and writers for tables, files embedded in tables, the model store and reports."""
