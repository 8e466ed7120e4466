"""Data quality audits that report issues in the exports and how cleaning handles them."""
