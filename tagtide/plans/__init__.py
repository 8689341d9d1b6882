"""End-to-end jobs, and one entry point per named query over a table root."""
