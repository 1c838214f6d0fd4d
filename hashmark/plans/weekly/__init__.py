"""Weekly player performance: points, finishes and roles."""
