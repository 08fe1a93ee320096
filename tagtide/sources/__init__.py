"""Where messages come from and where rows go: stored messages, Kafka records,
output tables."""
