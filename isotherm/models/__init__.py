"""Models fitted to the temperature readings."""
