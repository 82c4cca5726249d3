"""Structured Streaming jobs that keep purchase and order tables current as data lands."""
