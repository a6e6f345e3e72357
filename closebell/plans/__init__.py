"""End-to-end jobs composed from sources and operators: ingest, load, refresh, publish and report."""
