"""Generic DataFrame operators with no hospital-specific logic, designed for any number of rows per key."""
