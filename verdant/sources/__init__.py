"""Readers: the readings topic, device archives, the site registry and SQL tables."""
