"""DataFrame-to-DataFrame operators for change logs, state, history, quality and marts."""
