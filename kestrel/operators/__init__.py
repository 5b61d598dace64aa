"""Relational operators built from DataFrame calls: windows, keyed folds, joins,
sampling, layout and user functions."""
