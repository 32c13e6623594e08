"""Relational steps from landed card objects to prices, history and reports."""
