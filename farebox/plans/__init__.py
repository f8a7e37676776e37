"""Layer jobs and named runs over input tables."""
