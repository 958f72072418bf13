"""Readers, writers and warehouse table storage."""
