"""Training, scoring and explanation of tree ensembles on Spark."""
