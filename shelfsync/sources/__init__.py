"""Readers: landed tables with declared schemas, and the HTTP fetcher that lands pages."""
