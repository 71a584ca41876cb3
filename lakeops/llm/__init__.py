"""Preparing text corpora for language-model training: near-duplicate joins, secret scans,
chat formatting, toxicity scores, fingerprints, token counts, packing, mixing, passage and
embedding deduplication."""
