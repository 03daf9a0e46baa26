"""rollwise.functions."""
