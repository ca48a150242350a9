"""Table operators: occurrences, state lookup, scoring, training and evaluation."""
