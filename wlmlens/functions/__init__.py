"""Column helpers: time arithmetic and text parsing."""
