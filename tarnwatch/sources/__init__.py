"""Readers, cleaners and sinks for the landed monitoring tables."""
