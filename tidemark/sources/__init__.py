"""Readers: raw control and source tables, JDBC, files and synthetic data."""
