"""Writers: model tables, the month/day lake, message folders and state tables."""
