"""Financial health scores, their labels, and rule-based pros and cons."""
