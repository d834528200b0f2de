"""Structured Streaming jobs that keep trends, shares and reports current as order lines arrive."""
