"""Readers and writers: bronze tables, landing files, published tables."""
