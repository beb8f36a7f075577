"""Sinks: versioned table snapshots with an atomic switch, and side tables."""
