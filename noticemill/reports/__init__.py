"""Summary and detail reports for campaign operators."""
