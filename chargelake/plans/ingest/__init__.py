"""Ingestion of delivered CSV and JSON files into bronze tables."""
