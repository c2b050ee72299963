"""Analyses implemented as DataFrame-to-DataFrame transformations."""
