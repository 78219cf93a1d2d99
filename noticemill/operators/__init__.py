"""Generic, skew-resistant DataFrame operators with no mailing-specific logic."""
