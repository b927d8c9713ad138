"""plans of foilake."""
