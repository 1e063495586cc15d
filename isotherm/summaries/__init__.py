"""Additional city and country aggregations: other time grains, extremes, distributions and rankings."""
