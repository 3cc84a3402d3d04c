"""Schemas, readers and warehouse table storage."""
