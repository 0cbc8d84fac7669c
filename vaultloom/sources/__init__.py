"""Readers and writers: typed extracts, CSV files, stored tables and scratch space."""
