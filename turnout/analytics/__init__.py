"""Descriptive analytics on the games table by time, venue, team and promotion."""
