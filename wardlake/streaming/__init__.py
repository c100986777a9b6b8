"""Structured Streaming jobs that keep warehouse tables current and resume from checkpoints."""
