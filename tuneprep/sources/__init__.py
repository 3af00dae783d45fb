"""Readers and writers for every file format and folder layout that the jobs use."""
