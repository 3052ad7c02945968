"""Structured Streaming versions of the loads: raw quotes and payloads arriving as files."""
