"""Convert season projections into auction prices."""
