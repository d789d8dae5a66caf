"""Readers for the input tables, the message stream and stored consumer offsets."""
