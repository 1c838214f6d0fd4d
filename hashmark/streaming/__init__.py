"""Structured Streaming jobs that update tables as feed files arrive.

Corrections can arrive up to a year late and must still be applied, so no job uses a watermark. Every job can be
stopped and restarted at any point without losing or duplicating rows.
"""
