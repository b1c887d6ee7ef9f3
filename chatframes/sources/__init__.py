"""Readers for landed response pages and configuration tables."""
