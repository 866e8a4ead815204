"""Operators for building language-model training data from documents.

Each module holds one operator with its own interface and a job over the
stored tables of documents, pages or embeddings. Nothing else in the package
imports this subpackage.
"""
