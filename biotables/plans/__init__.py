"""End-to-end jobs: each reads the source tables under a folder and returns
the resulting DataFrame (and, for publishing jobs, writes its outputs)."""
