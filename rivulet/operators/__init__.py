"""DataFrame operators: text, routing, keyed aggregates, folds, lifecycle maps and estimates."""
