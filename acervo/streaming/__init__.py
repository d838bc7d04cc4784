"""Structured Streaming versions of the jobs, which process all available data and then exit."""
