"""The long-running Structured Streaming jobs over the interaction log."""
