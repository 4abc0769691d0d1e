"""Durable jobs that read tables, compute with the operators and publish."""
