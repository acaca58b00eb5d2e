"""Revenue assurance: completeness, uniqueness, validity and rating checks on charging records."""
