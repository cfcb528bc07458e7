"""Models trained on the readings table."""
