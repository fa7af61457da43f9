"""Readers: text files, key/value lines, sequence files, stored files and tables."""
