"""Graph analytics on customers, accounts and merchants."""
