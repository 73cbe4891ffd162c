"""Evaluation of predictions served by deployed models."""
