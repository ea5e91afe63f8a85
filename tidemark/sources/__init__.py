"""Readers for the source table, the landing bucket and the message topic."""
