"""Readers for raw feeds and boundary layers, and table storage for job output."""
