"""Readers for input tables and storage for the tables that jobs manage."""
