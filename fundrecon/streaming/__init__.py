"""Structured Streaming jobs: incremental ingestion and the monitors that ride on it."""
