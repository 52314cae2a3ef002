"""Models trained on the published tables."""
