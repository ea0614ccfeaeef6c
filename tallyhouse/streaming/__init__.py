"""Structured Streaming jobs: landing-file loads, running counts, quarantine, dimension upserts, file watch."""
