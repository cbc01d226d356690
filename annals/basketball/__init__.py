"""Schemas, specs and jobs for the basketball player warehouse."""
