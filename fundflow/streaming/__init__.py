"""Structured Streaming jobs that incrementally update warehouse tables as pages and trades arrive."""
