"""Restartable Structured Streaming jobs for incoming flight and weather data."""
