"""sources of foilake."""
