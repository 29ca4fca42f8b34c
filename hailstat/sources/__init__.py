"""Readers for fleet datasets, message topics, drop folders, log files and databases."""
