"""Readers for raw tables, delimited files, archives, saved pages and cached lookup responses."""
