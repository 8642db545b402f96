"""Workforce queries and reports built on the history and current-state tables."""
