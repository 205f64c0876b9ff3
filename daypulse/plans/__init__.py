"""plans of daypulse."""
