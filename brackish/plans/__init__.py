"""End-to-end jobs that read a directory of input files and write a directory of tables."""
