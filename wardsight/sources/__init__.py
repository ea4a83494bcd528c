"""Readers for chart files and tables, and writers for publishing results."""
