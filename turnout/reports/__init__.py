"""The six standard reports, registered as temporary views on every load."""
