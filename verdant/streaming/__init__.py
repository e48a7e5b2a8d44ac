"""Structured Streaming forms of the jobs and the farm streaming application."""
