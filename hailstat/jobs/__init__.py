"""Idempotent batch jobs that write warehouse tables."""
