"""Jobs that merge delivery data into the star schema warehouse."""
