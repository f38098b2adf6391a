"""Readers for input tables and files, and idempotent table writers."""
