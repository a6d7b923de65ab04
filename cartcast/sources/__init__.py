"""Readers, writers and job output locations."""
