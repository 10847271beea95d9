"""Spatial jobs that assign permits and stations to river basins and grid cells."""
