"""Column expressions: text normalisation, money arithmetic and exact sums, dates and interest."""
