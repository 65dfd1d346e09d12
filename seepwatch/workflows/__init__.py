"""Workflows that persist state across runs and order their writes so restarts are safe."""
