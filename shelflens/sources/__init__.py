"""Readers and writers for input tables, image folders, zip archives, saved tables and CSV."""
