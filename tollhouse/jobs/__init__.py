"""Jobs that keep the lakehouse up to date. Each is safe to rerun after a failure."""
