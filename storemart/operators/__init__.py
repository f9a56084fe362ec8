"""Domain-agnostic DataFrame operators that keep work distributed under heavy key skew."""
