"""Learned fault scoring that replaces the placeholder anomaly rule."""
