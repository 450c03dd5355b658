"""Whole jobs composed from operators: reports, sweeps and derived graphs."""
