"""Column expressions: validity, name cleaning, text features, folds, UTC dates."""
