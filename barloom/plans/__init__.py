"""Strategies for distributing ordered computations so no task holds an entire long series."""
