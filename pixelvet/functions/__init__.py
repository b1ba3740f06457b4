"""Column expressions for paths, safe arithmetic, class scores and seeded randomness."""
