"""Warehouse tables and their load logic."""
