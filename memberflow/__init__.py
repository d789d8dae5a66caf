"""Batch and streaming analytics for the behaviour log of a video service with paying members."""

__version__ = "0.1.0"
