"""Column expressions for rates, calendar keys, text cleaning, offense rules, projection and planar geometry."""
