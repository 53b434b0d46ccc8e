"""Ratings, effect estimates and forecasts. Per-team and per-venue parameters stay in DataFrames."""
