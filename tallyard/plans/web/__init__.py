"""Clickstream analytics jobs for the web shop."""
