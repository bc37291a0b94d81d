"""Readers, writers and catalog maintenance."""
