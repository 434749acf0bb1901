"""Models trained on the graph and logs: recommendations, owner prediction, embeddings and anomaly detection."""
