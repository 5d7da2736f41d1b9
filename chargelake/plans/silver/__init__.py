"""Bronze-to-silver jobs that conform each source layout to a common schema of CPT-coded charges."""
