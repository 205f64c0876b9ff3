"""operators of daypulse."""
