"""Continuously updated tables fed by landing vendor responses."""
