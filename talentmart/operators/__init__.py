"""Reusable distributed operators: joins, keys, windows, changes and checks."""
