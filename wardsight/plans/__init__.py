"""Sepsis pipeline jobs built from the operators, learners and sources."""
