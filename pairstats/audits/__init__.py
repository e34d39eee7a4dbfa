"""Data quality checks for raw records, stage outputs, stopword lists and the corpus as a whole."""
