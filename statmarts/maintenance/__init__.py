"""Table maintenance between refreshes: restatements, corrections and late-arriving data."""
