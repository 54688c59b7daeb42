"""Training, scoring and tracking of models that predict whether a customer returns."""
