"""Operators for preparing language-model training data: archives, quality, duplicates,
personal data, toxicity, mixing and tokenization. Nothing else in the library imports this
subpackage."""
