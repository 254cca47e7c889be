"""Numeric constants shared by every module."""

# Probabilities are kept within [EPS, 1 - EPS] before any logarithm is taken.
EPS = 1e-15

# Default share of labelled rows held out for early stopping.
DEFAULT_VALIDATION_SHARE = 0.25

# Epochs without validation improvement before training stops.
PATIENCE_EPOCHS = 10

# Slope of the steep sigmoid when a table does not state one.
STEEP_SIGMOID_SLOPE = 4.9
