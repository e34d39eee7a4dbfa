"""The graph of strongly associated words, with algorithms implemented as joins and aggregations."""
