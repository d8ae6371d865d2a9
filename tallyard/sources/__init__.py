"""Readers for the shop's input tables and failure-safe writers for job output."""
