"""Training-data operators: de-duplication, filtering, mixing, packing and search over text corpora."""
