"""Revenue breakdowns by product, country, category, discount and basket."""
