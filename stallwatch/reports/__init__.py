"""Reporting tables for dashboards and seller outreach teams."""
