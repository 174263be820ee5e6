"""Readers for the raw input tables and writers for serving tables."""
