"""Transform raw exports and uploaded files into typed, standardised tables."""
