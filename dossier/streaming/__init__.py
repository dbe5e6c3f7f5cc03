"""Structured Streaming jobs over the account and address change feeds."""
