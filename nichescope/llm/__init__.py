"""Operators that turn a document table into training data for language
models: quality filtering, deduplication, language identification, source
mixing, sequence packing and token files."""
