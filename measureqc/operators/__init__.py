"""The checks and repairs, each a pure function of the input tables."""
