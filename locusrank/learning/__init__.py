"""Models trained on the scores and the network. All predictions are out-of-sample."""
