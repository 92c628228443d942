"""Models trained on vital signs."""
