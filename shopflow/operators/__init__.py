"""Reusable DataFrame operators: cleaning, joins and measures."""
