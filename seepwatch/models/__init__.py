"""Lightweight Spark ML models for planning scans and triaging findings."""
