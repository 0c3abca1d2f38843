"""Analyses implemented as DataFrame transformations.

``transactions`` and ``payments`` arguments must match the declared schemas. Operators do not clean
their input, and string comparisons are always exact.
"""
