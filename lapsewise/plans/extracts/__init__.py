"""Extracts of the raw tables for analysts."""
