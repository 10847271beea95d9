"""Jobs that convert stored coordinates to points, and detect and repair invalid coordinates."""
