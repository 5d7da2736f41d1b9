"""Entity resolution and similarity matching for codes, payer names, descriptions and hospitals."""
