"""functions of daypulse."""
