"""Models trained on warehouse data. Predictive models take a cutoff and train only on data from before it."""
