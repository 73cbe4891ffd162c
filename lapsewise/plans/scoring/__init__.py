"""Batch scoring with saved or externally trained models."""
