"""Brute-force reference implementations of the jobs, using different parsers from the library's."""
