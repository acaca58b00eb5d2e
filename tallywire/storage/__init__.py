"""Storage layer for jobs: scratch space and tables with atomic commits."""
