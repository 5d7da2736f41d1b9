"""Data profiling and quality checks for every layer."""
