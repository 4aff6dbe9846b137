"""DataFrame operators over trade records and ledgers."""
