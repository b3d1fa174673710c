"""Structured Streaming intake that keeps current tables up to date."""
