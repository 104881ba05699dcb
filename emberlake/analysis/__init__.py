"""Summaries and statistics over the clean tables and the marts."""
