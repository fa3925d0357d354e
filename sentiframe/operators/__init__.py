"""DataFrame operators: corpus preparation, features, model, scoring, evaluation."""
