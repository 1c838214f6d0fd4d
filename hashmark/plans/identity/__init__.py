"""Entity resolution across the feeds' id systems."""
