"""Loading the crash extracts, checking their columns, and storing results."""
