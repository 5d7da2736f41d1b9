"""End-to-end pipelines that load hospital data through every layer in one run."""
