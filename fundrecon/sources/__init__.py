"""Readers and writers: position files, the position store, price tables and reports."""
