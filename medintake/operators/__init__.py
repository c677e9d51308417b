"""DataFrame-to-DataFrame operators, independent of where the tables come from."""
