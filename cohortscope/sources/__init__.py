"""Readers of the landed tables and writers of report outputs."""
