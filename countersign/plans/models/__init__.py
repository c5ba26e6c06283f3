"""Lightweight statistical models that detect problems count checks miss."""
