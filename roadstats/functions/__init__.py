"""Named row conditions and scalar helpers over the all-string crash columns."""
