"""DataFrame operators: cleaning, features, profiles, model, metrics, scenarios."""
