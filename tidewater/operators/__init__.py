"""Batch operators over whole tables."""
