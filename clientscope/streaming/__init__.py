"""Streaming: incremental staging of delimited exports as they arrive."""
