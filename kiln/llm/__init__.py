"""Operators that prepare text corpora for language-model training.

Every operator is a function over DataFrames: fingerprints, tokenization, language
identification, page extraction, secret scans, near-duplicate groups, surrogates
for personal data, packing, quality rules and licence scans.
"""
