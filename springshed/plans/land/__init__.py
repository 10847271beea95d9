"""Land management projects: migration to the new data model and geometry analysis."""
