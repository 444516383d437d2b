"""Reusable DataFrame -> DataFrame operators (cleaning, history, joins, checks)."""
