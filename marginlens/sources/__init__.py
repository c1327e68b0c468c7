"""Readers for tables and export files, and storage for results."""
