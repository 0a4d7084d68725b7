"""Readers and decoders for the landed tables."""
