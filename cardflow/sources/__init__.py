"""Readers for the landing folder of statements and for stored tables."""
