"""Estimates of routes run and per-route receiving efficiency."""
