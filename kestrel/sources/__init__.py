"""Readers and parsers that turn landed files and tables into typed DataFrames."""
