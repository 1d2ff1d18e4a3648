"""DataFrame-to-DataFrame operators of the factor and broker-flow models."""
