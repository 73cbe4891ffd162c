"""Ingestion of CSV deliveries and new data releases."""
