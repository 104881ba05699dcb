"""Audit jobs that validate the source feeds and reconcile them with the pipeline's output."""
