"""Data quality checks within and across feeds."""
