"""Corpus operator tests. ``TOKENIZER_DIR`` must point to the folder of vocabulary files."""
