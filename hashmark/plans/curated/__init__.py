"""Curated tables for analysts: the feeds filtered to skill positions."""
