"""Domain-independent DataFrame operators. All of them return exact results even under heavy key skew."""
