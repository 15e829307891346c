"""Feature tables for models: the 42 statistics by career, season and date, and recent form per race entry."""
