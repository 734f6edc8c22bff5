"""End-to-end jobs: panel builds, stored-panel maintenance and user queries."""
