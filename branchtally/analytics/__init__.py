"""Analytics on warehouse data: identity resolution, the loan portfolio and the insurance portfolio."""
