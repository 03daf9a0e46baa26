"""rollwise.plans."""
