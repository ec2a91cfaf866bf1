"""Column expressions shared by the reports: month labels, text normalisation, exact sums and means, key hashing."""
