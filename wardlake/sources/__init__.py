"""Data sources and sinks: landing directories, warehouse tables and scratch storage."""
