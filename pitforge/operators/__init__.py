"""DataFrame -> DataFrame operators: cleaning, temporal joins, features, ordering,
statistical preparation, selection, models and reports."""
