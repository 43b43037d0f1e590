"""Readers, writers, named tables and the shared workspace."""
