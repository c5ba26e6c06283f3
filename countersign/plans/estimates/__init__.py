"""Cheap estimates from sketches and samples, for tables too large to compare exactly."""
