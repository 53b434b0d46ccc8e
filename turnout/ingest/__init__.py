"""Transformations that flatten raw feed documents into team, venue and game rows."""
