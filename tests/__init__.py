"""Tests for the stallwatch library."""
