"""Input readers and storage for intermediate and published tables."""
