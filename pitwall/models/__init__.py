"""Ratings and predictive models, the downstream use case for the feature tables."""
