"""Whole runs per qualification, their reports, and the catalogue of jobs."""
