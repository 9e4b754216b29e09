"""DataFrame -> DataFrame operators over feed, dictionary and ledger tables."""
