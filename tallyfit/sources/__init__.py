"""Readers for stored tables and raw text files."""
