"""Workforce pipelines: seat assignments, agent activity and performance."""
