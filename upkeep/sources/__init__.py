"""Readers for the stored tables and the request files."""
