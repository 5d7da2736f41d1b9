"""Price and code models that are fitted with aggregations, stored as tables and applied with joins."""
