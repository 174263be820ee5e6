"""Structured Streaming jobs: the serving tables kept up to date as logs and changes arrive."""
