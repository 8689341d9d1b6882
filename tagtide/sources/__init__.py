"""Readers: the question tables, the lake, landed API pages and the message log."""
