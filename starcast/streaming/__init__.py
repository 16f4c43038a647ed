"""Structured Streaming jobs. Each keeps its output tables and its checkpoint in one ``Store``."""
