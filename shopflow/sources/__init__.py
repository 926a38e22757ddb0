"""Readers for raw exports and schema enforcement with quarantine."""
