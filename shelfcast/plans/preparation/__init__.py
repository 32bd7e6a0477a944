"""Jobs that build the retail dataset from raw exports and manually submitted files, and export it."""
