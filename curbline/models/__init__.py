"""Statistical models of arrests and violence, each with its own evaluation metrics."""
