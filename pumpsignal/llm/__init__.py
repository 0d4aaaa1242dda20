"""Jobs that turn a raw text corpus into model training data."""
