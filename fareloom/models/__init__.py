"""Feature encoding, the five regressor families, hyperparameter search and model packaging."""
