"""Storage layer: versioned output tables and shared scratch space."""
