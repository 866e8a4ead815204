"""Readers and writers: book folders, stored indexes and similarity matrices."""
