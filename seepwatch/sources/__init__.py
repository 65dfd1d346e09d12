"""Readers that parse stored tables, saved responses, logs, reports and mirrors into typed rows."""
