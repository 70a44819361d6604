"""Whole jobs: each function takes a session and a folder of input tables."""
