"""Permit reports covering numbers, dates, links, compliance items and contractors."""
