"""Batch jobs that modify persisted state. All of them are safe to rerun."""
