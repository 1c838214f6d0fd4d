"""Play-by-play analyses. Unless noted otherwise, plays are deduplicated to their latest version."""
