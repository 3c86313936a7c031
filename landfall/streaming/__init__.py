"""Structured Streaming jobs that keep warehouse tables current as arrival files land."""
