"""Readers of the raw line tables and CSV exports, and writers of the deliverables."""
