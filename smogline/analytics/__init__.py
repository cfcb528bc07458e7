"""Batch reports over the readings table and the topics."""
