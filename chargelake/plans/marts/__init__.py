"""Summary tables for dashboards, built from a star schema."""
