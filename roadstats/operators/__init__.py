"""Filters, counts, crash-id joins, rankings and lineage cutting, as DataFrame functions."""
