"""Column-level functions: keys, casts, time arithmetic and text renderings."""
