"""End-to-end jobs: reports, sinks, table maintenance and models."""
