"""sources of daypulse."""
