"""streaming of daypulse."""
