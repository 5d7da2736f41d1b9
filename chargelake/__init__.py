"""Load hospital standard-charge files into analytics tables with PySpark."""

__version__ = "0.1.0"
