"""Reusable DataFrame operators: keys, joins, checks, conformance, history, graphs."""
