"""Parse landed pages, cards, geocoder responses and financial downloads into typed rows."""
