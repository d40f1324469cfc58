"""DataFrame-to-DataFrame operators: cleaning, joins, rankings and statistics."""
