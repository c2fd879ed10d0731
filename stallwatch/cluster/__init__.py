"""Cluster utilities for file system access, scratch storage and resource sizing."""
