"""Domain-independent DataFrame operators.

Each operator assumes that keys or groups may be heavily skewed and documents how it handles the skew.
"""
