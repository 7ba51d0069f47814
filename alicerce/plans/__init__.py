"""Batch jobs that load each warehouse stage, and the pipelines that orchestrate them."""
