"""DataFrame-to-DataFrame operators over the store and the files around it."""
