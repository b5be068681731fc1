"""Readers and writers for tables, bookmarks, text objects, databases and scratch space."""
