"""Data quality checks for the source feed, medallion layers and star schema."""
