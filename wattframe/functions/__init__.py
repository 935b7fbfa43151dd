"""Column expressions: numbers, times, codes and planar geometry."""
