"""Reusable DataFrame steps: commands and their order, ordered numbering, inserts, files, publishing."""
