"""End-to-end jobs: the three reports, staff requests, the weekly backfill and advisor digests."""
