"""Readers of the landed tables, manifests, responses and card files."""
