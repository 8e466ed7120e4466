"""Revenue, customer and product reports, and the dashboard views built on them."""
