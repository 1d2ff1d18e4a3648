"""End-to-end jobs: stage wiring, materialisation and the catalog of queries."""
