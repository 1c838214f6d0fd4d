"""Analytics, organized by subject area.

Modules transform DataFrames and publish no output. Each subject's ``queries`` module binds them to a feed
directory, and its ``sql`` directory specifies the expected results.
"""
