"""Query plans: analyses, marts and table changes, as DataFrame functions."""
