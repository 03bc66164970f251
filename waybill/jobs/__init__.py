"""Idempotent batch jobs that read from sources and write to targets."""
