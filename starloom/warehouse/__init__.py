"""Definitions, transformations and storage for the eight warehouse tables."""
