"""Operators that prepare text corpora for training language models:
quality rules and classifiers, de-duplication, licence and toxicity scans,
sharding, packing, source mixing and nearest-neighbour search."""
