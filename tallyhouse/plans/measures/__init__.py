"""A library of named measures that can be evaluated under any grouping and filters."""
