"""Training-data operators: cleaning, deduplicating, checking and packing text corpora."""
