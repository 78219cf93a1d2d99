"""Readers for source tables, inbound text files and the external warehouse."""
