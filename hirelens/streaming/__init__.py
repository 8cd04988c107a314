"""Streams of posting messages: landing, snapshot folding, daily counts, incremental loads."""
