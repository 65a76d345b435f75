"""Text operations for preparing training data: filtering, matching, extraction, formatting and tokenizing."""
