"""Readers and writers for input tables and job outputs."""
