"""Training-data preparation: operators that filter, mix, deduplicate and pack text corpora."""
