"""Modeling jobs on review data: ratings, recommendations, segments, forecasts and topics."""
