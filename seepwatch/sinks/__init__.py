"""Idempotent writers for tables and text documents."""
