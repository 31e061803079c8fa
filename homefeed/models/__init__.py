"""Models trained on the feeds: price index, home valuation, sale probability and area tiers."""
