"""Readers for landed tables and mappers for raw job-board responses."""
