"""Tests for the corpus operators. All texts, insults, URLs and secrets are synthetic."""
