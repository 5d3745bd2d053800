"""Readers and writers for input tables, raw text feeds, exchange files and persisted state."""
