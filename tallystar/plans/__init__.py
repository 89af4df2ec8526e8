"""Business rules as DataFrame transformations. This package does not publish any output."""
