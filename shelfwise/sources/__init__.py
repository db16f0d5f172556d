"""Readers, writers and snapshot selection."""
