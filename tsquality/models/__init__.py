"""Models fitted to cleaned readings."""
