"""End-to-end runs that chain operators and store their tables."""
