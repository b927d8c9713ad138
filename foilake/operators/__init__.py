"""operators of foilake."""
