"""Structured Streaming jobs that keep the reports and the warehouse current."""
