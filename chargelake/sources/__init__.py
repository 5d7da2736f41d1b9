"""Readers for hospital source files and job input tables."""
