"""rollwise.operators."""
