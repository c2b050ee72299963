"""The SLO breach model: features, training, scoring, evaluation and explanation."""
