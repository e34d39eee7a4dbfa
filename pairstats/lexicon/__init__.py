"""Word-level statistics from pair counts: totals, collocates, spelling variants and synonyms."""
