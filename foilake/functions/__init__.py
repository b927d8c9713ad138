"""functions of foilake."""
