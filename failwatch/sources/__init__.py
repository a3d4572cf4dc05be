"""Readers and writers for fail records, dimensions and the regulator feed."""
