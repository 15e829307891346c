"""Data quality checks for the feed, staged files and stored tables."""
