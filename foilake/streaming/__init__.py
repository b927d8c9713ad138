"""streaming of foilake."""
