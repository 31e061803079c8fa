"""Storage layer: scratch tables, published outputs and incrementally updated tables."""
