"""Jobs that report permitted water allocations, in gallons per day."""
