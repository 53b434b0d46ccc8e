"""End-to-end jobs that read from a data directory and write to a warehouse."""
