"""Readers and writers for input tables, crawler exports and the tables that jobs maintain."""
