"""Jobs that turn a document table into language-model training data."""
