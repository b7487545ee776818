"""Operators of the load: normalisation, extraction, merges, history, bridges."""
