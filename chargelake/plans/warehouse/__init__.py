"""Warehouse models loaded from stage, and the jobs that maintain them."""
