"""DataFrame-to-DataFrame steps of the adverse-event dataset."""
