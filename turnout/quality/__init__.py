"""Read-only data quality checks for the feeds, manually maintained files and warehouse tables."""
