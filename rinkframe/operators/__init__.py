"""DataFrame-to-DataFrame operators over plays, shots and grids."""
