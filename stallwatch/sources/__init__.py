"""Readers and writers for marketplace exports, output files and persisted tables."""
