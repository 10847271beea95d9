"""Pre-load validation of the source tables' keys, referential integrity and codes."""
