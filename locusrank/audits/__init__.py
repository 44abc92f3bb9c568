"""Input data quality and network coverage checks to run before relying on a selection."""
