"""Ratings, graph analytics and predictive models computed from staged data."""
