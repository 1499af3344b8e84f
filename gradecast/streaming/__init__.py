"""Structured Streaming jobs over teacher-grade submissions."""
