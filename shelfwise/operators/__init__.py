"""Lazy DataFrame operators: corpus, weighting, similarity, ranking, keywords,
catalog extraction, request handling, data quality and approximations."""
