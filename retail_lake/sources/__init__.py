"""Readers: the given tables, landed JSON lines and the paged product API."""
