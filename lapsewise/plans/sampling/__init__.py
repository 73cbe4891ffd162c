"""Class balancing, dataset splitting and sampling."""
