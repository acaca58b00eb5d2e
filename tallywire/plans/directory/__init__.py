"""Jobs that clean, validate and merge changes into the city directory."""
