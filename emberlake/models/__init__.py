"""Fitted models: fire causes, fire regimes, detection counts and event forecasts."""
