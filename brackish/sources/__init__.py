"""Readers for input files and tables, and storage for job output tables."""
