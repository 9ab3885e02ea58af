"""Operators for preparing language-model training data: formatting, filtering, de-duplication, tokens, audits."""
