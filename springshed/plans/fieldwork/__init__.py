"""Fieldwork planning: station sampling, inspection zones and predictive well models."""
