"""Operators for preparing text corpora: sharding, fingerprints, chat formatting,
tokenizing, near duplicates, personal data, quality rules, secrets and mixing."""
