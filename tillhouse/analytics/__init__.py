"""Sales, customer and product reports that supplement the two gold tables."""
