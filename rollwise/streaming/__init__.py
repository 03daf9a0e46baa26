"""rollwise.streaming."""
