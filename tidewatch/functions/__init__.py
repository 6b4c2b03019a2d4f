"""Column expressions shared by the analyses: calendar keys, exact ratios, z-scores."""
