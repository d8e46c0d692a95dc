"""Readers: platform tables, uploaded files, labelling-tool results, URIs."""
