"""Data quality checks, metrics and quarantine, in addition to the nine rules of the daily run."""
