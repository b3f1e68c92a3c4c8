"""Structured Streaming jobs over arriving extract files, restartable from their checkpoints."""
