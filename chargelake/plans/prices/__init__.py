"""Price comparisons across hospitals, payers, settings, regions and editions."""
