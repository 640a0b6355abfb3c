"""Readers for input tables and safe writers for results."""
