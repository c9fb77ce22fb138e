"""Column expressions: cleaning, dates, text pieces, collation folds and display text."""
