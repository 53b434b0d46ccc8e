"""Domain-independent DataFrame operators.

All are designed for skewed data, where a single key may account for a third of all rows.
"""
