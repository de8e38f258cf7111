"""Structured Streaming versions of the audits and of the current-records table."""
