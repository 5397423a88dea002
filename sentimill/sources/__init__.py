"""Readers and writers: raw lines, whole files, model folders, delimited text."""
