"""Text corpus preparation for language model training.

Operators filter, deduplicate, mix, score, search, archive and tokenize. Each processes all rows without
truncating texts; only the two classifiers are fitted on samples, whose size limits are configurable. The rest
of the library does not depend on this package.
"""
