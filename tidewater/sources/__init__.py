"""Readers: tables, CSV lines, topic frames and change events."""
