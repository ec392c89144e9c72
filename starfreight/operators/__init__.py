"""DataFrame-to-DataFrame operators: cleaning, dense keys, dimensions, facts,
series, trends, reports and integrity checks."""
