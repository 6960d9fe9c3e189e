"""DataFrame operators: curation, reports, ranking, text features and models."""
