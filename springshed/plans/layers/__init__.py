"""Build, publish and maintain the map layers."""
