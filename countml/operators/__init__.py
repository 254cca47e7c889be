"""DataFrame-to-DataFrame operators: cleaning, features, losses, blends, models."""
