"""Audit well permit locations by comparing station (new) and application (old) coordinates."""
