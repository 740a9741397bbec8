"""Table definitions, raw input readers, and the store that jobs write to."""
