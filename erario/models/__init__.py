"""Models trained on the silver expenses to prioritize reviews beyond the fixed rules."""
