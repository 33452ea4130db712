"""Batch jobs that read from and write to storage. Each returns its main output as written."""
