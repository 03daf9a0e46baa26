"""rollwise.sources."""
