"""End-to-end jobs that read exports and publish files or maintain persisted tables."""
