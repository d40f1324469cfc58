"""Schemas, readers and writers for the flight and weather tables."""
