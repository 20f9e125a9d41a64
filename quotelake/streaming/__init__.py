"""Structured Streaming jobs: the message stream to accepted and quarantine outputs."""
