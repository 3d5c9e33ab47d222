"""DataFrame operators shared across jobs. None requires all rows for a key in a single task."""
