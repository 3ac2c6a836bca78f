"""Structured Streaming maintenance of the answer fact and the monthly trend."""
