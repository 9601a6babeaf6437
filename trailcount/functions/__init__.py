"""Column -> Column building blocks: JSON text, numbers, text, time and position."""
