"""Batch jobs. Each reads warehouse tables, applies a plan, writes tables and is safe to rerun."""
