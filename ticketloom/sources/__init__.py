"""Readers for input tables and folders, and storage for output tables."""
