"""Readers and writers for tables, downloaded files and reports on any Hadoop file system."""
