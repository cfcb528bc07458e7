"""Data sinks. Every sink tolerates retries of the same write."""
