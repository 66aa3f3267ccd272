"""Text-corpus operators: language, duplicates, contamination, tokens, licences, toxicity and mixing."""
