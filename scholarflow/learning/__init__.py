"""Models that predict missing catalogue data: fields, topics, expected citations, venues and identities."""
