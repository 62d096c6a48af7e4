"""Typed readers for stored tables, service logs and event-bus records."""
